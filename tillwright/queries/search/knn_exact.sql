-- uses: request_item_scores
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM request_item_scores
QUALIFY rank <= k
