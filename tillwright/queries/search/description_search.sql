-- uses: product_descriptions
WITH counts AS (
    SELECT side, id, word, count(*) AS n, sqrt(sum(count(*) * count(*)) OVER (PARTITION BY side, id)) AS norm
    FROM (
        SELECT side, id, unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}]+')[1:128]) AS word
        FROM (
            SELECT 'request' AS side, query_id AS id, query_text AS text FROM search_requests
            UNION ALL
            SELECT 'product', product_id, description FROM product_descriptions
        )
    )
    GROUP BY side, id, word
), scores AS (
    SELECT q.id AS query_id, p.id AS product_id, round(sum(q.n * p.n) / any_value(q.norm * p.norm), 6) AS score
    FROM counts q JOIN counts p USING (word)
    WHERE q.side = 'request' AND p.side = 'product'
    GROUP BY q.id, p.id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id)::INT AS rank,
    product_id, score
FROM scores JOIN search_requests USING (query_id)
QUALIFY rank <= coalesce(top_k, 5)
