-- uses: catalog_clean_publish
WITH records AS (
    SELECT *, item_id = min(item_id) OVER (PARTITION BY product_id) AS is_first
    FROM product_store WHERE product_id IS NOT NULL
)
SELECT item_id, r.product_id,
    CASE
        WHEN c.product_id IS NULL THEN 'delete'
        WHEN (r.product_code, r.product_name, r.category, r.subcategory, r.list_price, r.stock, r.color, r.size)
            IS DISTINCT FROM
            (c.product_code, c.product_name, c.category, c.subcategory, c.list_price, c.stock, c.color, c.size)
            THEN 'update'
        ELSE 'unchanged'
    END AS action,
    r.list_price AS old_price, c.list_price, r.stock AS old_stock, c.stock
FROM records r LEFT JOIN catalog_clean_publish c ON c.product_id = r.product_id AND is_first
UNION ALL
SELECT (SELECT coalesce(max(item_id), -1) FROM product_store) + row_number() OVER (ORDER BY row_no),
    product_id, 'insert', NULL, list_price, NULL, stock
FROM catalog_clean_publish ANTI JOIN records USING (product_id)
