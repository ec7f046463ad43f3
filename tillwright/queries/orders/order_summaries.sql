-- uses: order_store_upsert, order_lines
SELECT order_id, 'document' AS source, customer_name, customer_phone, max(line_no) AS item_count,
    total_amount, status, created_text
FROM order_lines
GROUP BY ALL
UNION ALL
SELECT order_id, 'flat', coalesce(customer_name, 'N/A'), coalesce(customer_phone, 'N/A'), coalesce(total_items, 0),
    coalesce(total_amount, 0), coalesce(upper(status), 'N/A'),
    coalesce(strftime(created_at, '%Y-%m-%dT%H:%M:%S'), 'N/A')
FROM order_store_upsert ANTI JOIN order_lines USING (order_id)
