-- uses: catalog_export
SELECT dimension, label, count(*) AS product_count,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label)::INT AS position
FROM (
    SELECT unnest(['sales_class', 'margin_class']) AS dimension, unnest([sales_class, margin_class]) AS label
    FROM catalog_export
)
GROUP BY dimension, label
