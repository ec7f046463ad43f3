-- uses: sales_lines
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS all_orders
    FROM (SELECT DISTINCT order_id, product_id FROM sales_lines WHERE quantity > 0)
)
SELECT a.product_id, row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank,
    b.product_id AS other_id, count(*) AS shared_orders, count(*) / a.orders AS confidence,
    count(*) / a.orders / (b.orders / a.all_orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders, a.all_orders
QUALIFY rank <= 5
