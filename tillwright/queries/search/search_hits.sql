-- uses: request_item_scores
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id)::INT AS rank,
    item_id, product_id, coalesce(product_name, 'N/A') AS name,
    coalesce(category, 'N/A') AS category, coalesce(subcategory, 'N/A') AS subcategory,
    coalesce(list_price, 0) AS price, coalesce(stock, 0) AS stock,
    coalesce(color, 'N/A') AS color, coalesce(size, 'N/A') AS size, score
FROM (
    FROM request_item_scores
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id) <= 2 * k::BIGINT
)
JOIN product_store USING (item_id)
WHERE product_id IS NOT NULL
QUALIFY rank <= k
