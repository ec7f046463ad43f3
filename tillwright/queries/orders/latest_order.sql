-- uses: order_store_upsert, order_lines
SELECT order_id, coalesce(line_no, 0) AS line_no, o.customer_name, o.customer_phone, o.total_amount, o.status,
    created_at, name, quantity, subtotal
FROM (FROM order_store_upsert ORDER BY created_at DESC NULLS LAST, order_id DESC LIMIT 1) o
LEFT JOIN order_lines USING (order_id)
