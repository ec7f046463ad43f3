-- uses: order_store_upsert
SELECT order_id, created_at::DATE AS order_date, count(*) OVER (PARTITION BY order_date) AS day_orders
FROM order_store_upsert
WHERE created_at IS NOT NULL
