-- uses: cleaned_catalogs
SELECT item_id, product_id, row_no AS catalog_pos, product_code, product_name, category, subcategory, list_price,
    stock, margin_pct, price_cost_ratio, sales_velocity, description, color, size, sales_class,
    z[1] AS price_z, z[2] AS margin_z, z[3] AS stock_z, z[4] AS units_z, z[5] AS priority_z
FROM (
    SELECT *, [(x[i] - means[i]) / if(deviations[i] = 0, 1, deviations[i]) FOR i IN [1, 2, 3, 4, 5]] AS z
    FROM cleaned_catalogs
    WHERE origin = 'export'
)
