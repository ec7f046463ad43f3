-- uses: chat_orders
SELECT item_id, held AS stock, max(so_far) AS ordered_units, count(*) AS order_count, max(so_far) - held AS shortfall,
    arg_min(order_id, so_far) FILTER (so_far > held) AS first_short_order
FROM (
    SELECT item_id, order_id, coalesce(stock, 0) AS held,
        sum(quantity) OVER (PARTITION BY item_id ORDER BY created_at, order_id)::BIGINT AS so_far
    FROM chat_orders LEFT JOIN product_store USING (item_id)
    WHERE quantity > 0
)
GROUP BY item_id, held
HAVING shortfall > 0
