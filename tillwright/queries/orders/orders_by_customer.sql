-- uses: order_store_upsert
SELECT order_id, replace(lower(customer_name), ' ', '_') AS customer_key,
    row_number() OVER (PARTITION BY customer_key ORDER BY order_id) AS order_no,
    count(*) OVER (PARTITION BY customer_key) AS customer_orders
FROM order_store_upsert
WHERE customer_name IS NOT NULL
