-- uses: store_audit, merged_orders, order_lines, chat_orders
WITH items AS (
    SELECT order_id, line_no, name, quantity, subtotal FROM chat_orders
    UNION ALL
    SELECT order_id, line_no, name, quantity, subtotal FROM order_lines ANTI JOIN chat_orders USING (order_id)
), latest AS (
    FROM (FROM merged_orders ORDER BY created_at DESC NULLS LAST, order_id DESC LIMIT 1)
    LEFT JOIN items USING (order_id)
)
SELECT coalesce(line_no, 0) AS line_no, indexed_count, product_count, min_item_id, max_item_id, missing_count,
    (SELECT count(*) FROM merged_orders) AS order_count, order_id, customer_name, customer_phone, total_amount,
    status, created_at, name, quantity, subtotal
FROM store_audit LEFT JOIN latest ON true
