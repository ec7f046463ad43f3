-- uses: feature_scaler_fit, catalog_export
WITH standardized AS (
    SELECT product_id, list((coalesce(value, 0) - mean) / scale ORDER BY position) AS z
    FROM (
        SELECT product_id, unnest([1, 2, 3, 4, 5]) AS position,
            unnest([list_price, margin_pct, stock, units_sold, priority_score]) AS value
        FROM catalog_export
    )
    JOIN feature_scaler_fit USING (position)
    GROUP BY product_id
)
SELECT product_id, z[1] AS price_z, z[2] AS margin_z, z[3] AS stock_z, z[4] AS units_z, z[5] AS priority_z
FROM standardized
