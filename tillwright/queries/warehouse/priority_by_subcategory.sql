-- uses: catalog_export
SELECT subcategory, row_number() OVER (PARTITION BY subcategory ORDER BY priority_score DESC, product_id)::INT AS rank,
    product_id, product_name, priority_score, stock, list_price, suggested_min_pct, suggested_max_pct
FROM catalog_export
WHERE subcategory IS NOT NULL AND priority_score IS NOT NULL AND stock > 0 AND inventory_status LIKE 'Stock%'
QUALIFY rank <= 10
