SELECT query_id, coalesce(top_k, 5) AS k,
    CASE
        WHEN regexp_full_match(coalesce(query_text, ''), '[\s\v\x85\pZ]*') THEN 'blank'
        WHEN text_vector IS NULL OR len(text_vector) <> 384
            OR len([value FOR value IN text_vector IF isfinite(value)]) <> 384 THEN 'bad_vector'
        WHEN k < 1 THEN 'bad_k'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN [value / if(norm > 0, norm, 1) FOR value IN padded] END AS unit
FROM (
    SELECT *, text_vector::DOUBLE[] || [0, 0, 0, 0, 0]::DOUBLE[] AS padded,
        sqrt(list_sum([value * value FOR value IN padded])) AS norm
    FROM search_requests
)
