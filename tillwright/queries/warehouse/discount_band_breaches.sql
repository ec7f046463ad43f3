-- uses: sales_lines, margin_pricing
SELECT product_id, suggested_max_pct, count(*) AS line_count, count(*) FILTER (breach) AS breach_count,
    coalesce(sum(line_total) FILTER (breach), 0) AS breach_revenue,
    count(*) FILTER (unit_price * (1 - coalesce(discount, 0)) < standard_cost) AS below_cost_count
FROM (
    SELECT *, discount > 0 AND discount * 100 > suggested_max_pct::DECIMAL(28, 2) AS breach
    FROM sales_lines JOIN margin_pricing USING (product_id) JOIN product USING (product_id)
    WHERE quantity > 0
)
GROUP BY product_id, suggested_max_pct
