-- The sales history over all lines, and over the old loads alone. Averages are taken in whole ten-thousandths.
WITH totals AS (
    SELECT loads, product_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(quantity) AS units,
        (sum(unit_price) * 10000)::HUGEINT AS price_sum, count(unit_price) AS prices,
        min(unit_price) AS price_min, max(unit_price) AS price_max,
        (sum(discount) * 10000)::HUGEINT AS discount_sum, count(discount) AS discounts,
        max(discount)::DECIMAL(12, 4) AS discount_max, coalesce(sum(line_total), 0) AS exact_revenue,
        min(order_date)::DATE AS first_sale_date, max(order_date)::DATE AS last_sale_date
    FROM (
        SELECT *, unnest(CASE WHEN loaded_at < TIMESTAMP '2025-10-01' THEN ['all', 'old'] ELSE ['all'] END) AS loads
        FROM order_detail JOIN order_header USING (order_id)
        WHERE order_date >= TIMESTAMP '2013-01-01'
    )
    GROUP BY loads, product_id
)
SELECT loads, line_count, exact_revenue, product_id, order_count, coalesce(units, 0)::BIGINT AS units_sold,
    coalesce(sign(price_sum) * ((abs(price_sum) + 50 * prices) // nullif(100 * prices, 0)) / 100, 0) AS avg_sold_price,
    coalesce(round(price_min, 2), 0)::DOUBLE AS min_sold_price,
    coalesce(round(price_max, 2), 0)::DOUBLE AS max_sold_price,
    round(exact_revenue, 2)::DOUBLE AS revenue,
    coalesce(sign(discount_sum) * ((2 * abs(discount_sum) + discounts) // nullif(2 * discounts, 0)) / 100, 0)
        AS avg_discount_pct,
    coalesce(round(discount_max * 100, 2), 0)::DOUBLE AS max_discount_pct,
    first_sale_date, last_sale_date, (DATE '2025-11-01' - last_sale_date)::INT AS days_since_sale
FROM totals
