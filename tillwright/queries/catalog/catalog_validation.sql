-- uses: catalog_csv_ingest
SELECT row_no, product_id,
    CASE WHEN product_id IS NOT NULL THEN min(row_no) OVER (PARTITION BY product_id) END AS first_row_no,
    CASE
        WHEN product_id IS NULL THEN 'product_id'
        WHEN product_code IS NULL THEN 'product_code'
        WHEN product_name IS NULL THEN 'product_name'
        WHEN category IS NULL THEN 'category'
        WHEN subcategory IS NULL THEN 'subcategory'
        WHEN list_price IS NULL THEN 'list_price'
    END AS missing_field,
    CASE
        WHEN row_no > first_row_no THEN 'duplicate'
        WHEN missing_field IS NOT NULL THEN 'missing_field'
        WHEN list_price <= 0 THEN 'bad_price'
        ELSE 'ok'
    END AS verdict
FROM catalog_csv_ingest
