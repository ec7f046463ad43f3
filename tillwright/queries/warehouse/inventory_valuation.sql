-- uses: listed_products
WITH stocked AS (
    SELECT p.*, coalesce(i.units, 0)::BIGINT AS stock, coalesce(i.locations, 0) AS location_count
    FROM listed_products p
    LEFT JOIN (
        SELECT product_id, sum(quantity) AS units, count(DISTINCT location_id) AS locations
        FROM product_inventory GROUP BY product_id
    ) i USING (product_id)
)
SELECT product_id, stock, location_count,
    round(stock * standard_cost, 2)::DOUBLE AS stock_value_cost,
    round(stock * list_price, 2)::DOUBLE AS stock_value_list,
    round_even(stock * list_price::DOUBLE * 100, 0) / 100 AS revenue_potential,
    CASE
        WHEN discontinued_at IS NOT NULL THEN 'Descontinuado'
        WHEN sell_start > TIMESTAMP '2025-11-01' THEN 'Proximo_Lanzamiento'
        WHEN sell_end < TIMESTAMP '2025-11-01' THEN 'Fuera_Catalogo'
        WHEN stock = 0 THEN 'Sin_Stock'
        WHEN stock <= 50 THEN 'Stock_Bajo'
        WHEN stock <= 200 THEN 'Stock_Medio'
        ELSE 'Stock_Alto'
    END AS inventory_status
FROM stocked
