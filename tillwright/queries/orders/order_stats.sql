-- uses: order_store_upsert
SELECT count(*) AS order_count, count(*) FILTER (created_at::DATE = DATE '2025-11-01') AS orders_today,
    coalesce(sum(total_amount), 0) AS total_sales, total_sales::DOUBLE / nullif(order_count, 0) AS avg_ticket
FROM order_store_upsert
WHERE order_id LIKE 'ORD-%'
