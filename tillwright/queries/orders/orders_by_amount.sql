-- uses: order_store_upsert
SELECT order_id, row_number() OVER (ORDER BY coalesce(total_amount, 0), order_id) AS position,
    coalesce(total_amount, 0) AS total_amount
FROM order_store_upsert
