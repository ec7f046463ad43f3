SELECT *, count(*) OVER (PARTITION BY facet, label) AS member_count
FROM (
    SELECT unnest(['category', 'subcategory']) AS facet, item_id, unnest([category, subcategory]) AS label
    FROM product_store WHERE product_id IS NOT NULL
)
WHERE label IS NOT NULL
