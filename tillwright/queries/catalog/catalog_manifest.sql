-- uses: catalog_clean_publish
SELECT (SELECT count(*) FROM catalog_feed) AS rows_in, count(*) AS rows_out, count(DISTINCT category) AS category_count,
    [
        'row_no', 'product_id', 'product_code', 'product_name', 'category', 'subcategory', 'color', 'size',
        'standard_cost', 'list_price', 'margin_pct', 'stock', 'units_sold', 'sales_class', 'priority_score',
        'price_cost_ratio', 'sales_velocity'
    ] AS column_names
FROM catalog_clean_publish
