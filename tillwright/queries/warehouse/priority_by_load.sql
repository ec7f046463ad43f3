-- uses: inventory_valuation, margin_pricing, sales_by_load
WITH joined AS (
    SELECT loads, product_id, stock, margin_pct, coalesce(days_since_sale, 365) AS idle_days,
        coalesce(line_count, 0) AS line_count, coalesce(order_count, 0) AS order_count,
        coalesce(units_sold, 0) AS units_sold, coalesce(revenue, 0) AS revenue
    FROM (SELECT *, unnest(['all', 'old']) AS loads FROM inventory_valuation)
    JOIN margin_pricing USING (product_id)
    LEFT JOIN sales_by_load USING (product_id, loads)
)
SELECT loads, line_count, revenue, product_id, stock, order_count, units_sold,
    CASE stock WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE units_sold // stock END AS turnover,
    CASE
        WHEN order_count >= 100 THEN if(stock >= 100, 'Estrella', 'Alta_Demanda_Bajo_Stock')
        WHEN order_count < 50 AND stock >= 200 THEN 'Sobrestockeado'
        ELSE if(order_count = 0, 'Sin_Ventas', 'Normal')
    END AS sales_class,
    round_even(
        (margin_pct * 0.3 + stock / 100 * 0.2 + turnover::DOUBLE * 10 * 0.3 + (100 - idle_days) / 100 * 0.2) * 100, 0
    ) / 100 AS priority_score
FROM joined
