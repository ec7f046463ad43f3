-- uses: catalog_export
SELECT (catalog_pos + 1)::INT AS position, product_id, product_name, category, list_price, stock,
    margin_pct, avg_discount_pct, priority_score
FROM catalog_export
WHERE catalog_pos < 5
