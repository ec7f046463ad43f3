-- uses: session_commands
WITH chosen AS (
    SELECT a.*, s.command_id AS search_id,
        CASE WHEN a.product_id IS NOT NULL THEN list_position([h.item_id FOR h IN s.hits], a.product_id) END AS by_id,
        coalesce(by_id, CASE WHEN a.product_id BETWEEN 1 AND len(s.hits) THEN a.product_id END) AS place,
        s.hits[place] AS hit
    FROM (FROM session_commands WHERE action = 'add_to_cart') a
    ASOF LEFT JOIN (FROM session_commands WHERE action = 'search_products') s
        ON s.session_id = a.session_id AND s.epoch = a.epoch AND s.turn < a.turn
), resolved AS (
    SELECT command_id, if(by_id IS NULL, 'rank', 'id') AS way, place::INT AS hit_rank, hit.item_id,
        coalesce(hit.name, 'N/A') AS name, coalesce(hit.price, 0) AS price, coalesce(hit.stock, 0) AS stock,
        coalesce(hit.color, 'N/A') AS color, coalesce(hit.size, 'N/A') AS size
    FROM chosen WHERE hit.item_id IS NOT NULL
)
SELECT command_id, session_id, epoch, product_id AS requested_id, quantity, search_id,
    coalesce(way, 'unresolved') AS matched_by, hit_rank, item_id, name, price, stock, color, size
FROM chosen LEFT JOIN resolved USING (command_id)
