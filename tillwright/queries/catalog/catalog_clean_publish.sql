-- uses: cleaned_catalogs
SELECT row_no, product_id, product_code, product_name, category, subcategory, color, size, standard_cost, list_price,
    margin_pct, stock, units_sold, sales_class, priority_score, price_cost_ratio, sales_velocity
FROM cleaned_catalogs
WHERE origin = 'feed'
