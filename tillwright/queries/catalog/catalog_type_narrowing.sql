-- uses: catalog_clean_publish
WITH targets (place, column_name, target_type) AS (
    VALUES (1, 'product_id', 'int'), (2, 'stock', 'int'),
        (3, 'list_price', 'float'), (4, 'standard_cost', 'float'), (5, 'margin_pct', 'float')
), cells AS (
    SELECT row_no, unnest([1, 2, 3, 4, 5]) AS place,
        unnest([product_id, stock, list_price, standard_cost, margin_pct]) AS value
    FROM catalog_clean_publish
)
SELECT column_name, target_type, count(row_no) - count(value) AS null_count,
    count(row_no) FILTER (if(target_type = 'int', try_cast(value AS INT) IS NULL, abs(value) > 3.4028235e38))
        AS failed_count,
    failed_count = 0 AS narrowed
FROM targets LEFT JOIN cells USING (place)
GROUP BY column_name, target_type
