-- uses: order_store_upsert, chat_orders
SELECT DISTINCT order_id, customer_name, customer_phone, total_amount, status, created_at FROM chat_orders
UNION ALL
SELECT order_id, customer_name, customer_phone, total_amount, status, created_at
FROM order_store_upsert ANTI JOIN chat_orders USING (order_id)
