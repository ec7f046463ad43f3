-- uses: sales_lines
WITH monthly AS (
    SELECT coalesce(category, 'N/A') AS category, date_trunc('month', order_date)::DATE AS month,
        count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(line_total), 0) AS revenue
    FROM sales_lines
    LEFT JOIN product USING (product_id)
    LEFT JOIN product_subcategory USING (subcategory_id)
    LEFT JOIN product_category USING (category_id)
    GROUP BY 1, 2
)
SELECT m.*, m.revenue - p.revenue AS revenue_change
FROM monthly m LEFT JOIN monthly p ON p.category = m.category AND p.month + INTERVAL 1 MONTH = m.month
