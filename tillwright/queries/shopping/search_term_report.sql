-- uses: session_commands, cart_resolve, cart_additions
SELECT trim(regexp_replace(lower(coalesce(query, '')), '[\s\v\x85\pZ]+', ' ', 'g')) AS term,
    count(DISTINCT command_id) AS searches, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (coalesce(len(hits), 0) = 0) AS no_results,
    count(DISTINCT search_id) AS converted, avg(hit_rank) AS avg_hit_rank
FROM session_commands
LEFT JOIN (
    SELECT search_id, hit_rank FROM cart_resolve JOIN cart_additions USING (command_id)
    WHERE status IN ('success', 'updated')
) ON search_id = command_id
WHERE action = 'search_products'
GROUP BY term
