-- uses: inventory_valuation, sales_lines
SELECT product_id, stock, reorder_point, reorder_point - stock AS shortfall,
    coalesce(stock < safety_stock, false) AS below_safety, coalesce(units, 0)::BIGINT AS units_last_year,
    CASE WHEN units > 0 THEN stock * 365 / units END AS days_of_cover
FROM inventory_valuation
JOIN product USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(quantity) AS units FROM sales_lines
    WHERE order_date >= TIMESTAMP '2024-11-01' AND order_date < TIMESTAMP '2025-11-01'
    GROUP BY product_id
) USING (product_id)
WHERE inventory_status LIKE '%Stock%' AND stock <= reorder_point
