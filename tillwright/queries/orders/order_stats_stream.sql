-- uses: order_store_upsert
SELECT created_at::DATE AS order_date, count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_sales,
    total_sales::DOUBLE / order_count AS avg_ticket
FROM order_store_upsert
WHERE order_id LIKE 'ORD-%' AND created_at IS NOT NULL
GROUP BY order_date
