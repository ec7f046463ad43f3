-- uses: request_item_scores
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id)::INT AS rank,
    item_id, product_id, list_price, stock, score
FROM request_item_scores JOIN product_store USING (item_id)
WHERE product_id IS NOT NULL AND stock > 0 AND list_price > 0
QUALIFY rank <= k
