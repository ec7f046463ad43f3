-- uses: checked_requests
-- Brute force: every usable request against every usable item.
WITH items AS MATERIALIZED (
    SELECT item_id, embedding::DOUBLE[] AS vector FROM product_store
    WHERE len(embedding) = 389 AND len([value FOR value IN embedding IF isfinite(value)]) = 389
), requests AS MATERIALIZED (
    FROM checked_requests WHERE status = 'ok'
)
SELECT query_id, k, item_id, round(list_dot_product(unit, vector), 6) AS score,
    round(list_dot_product(unit, unit) - 2 * list_dot_product(unit, vector) + list_dot_product(vector, vector), 6)
        AS distance
FROM requests, items
