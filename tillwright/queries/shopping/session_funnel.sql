-- uses: session_timeline
SELECT visit_date, count(DISTINCT visit) AS visits,
    count(DISTINCT visit) FILTER (action = 'search_products') AS searched,
    count(DISTINCT visit) FILTER (action = 'search_products' AND hit_count > 0) AS got_hits,
    count(DISTINCT visit) FILTER (add_status = 'success') AS added,
    count(DISTINCT visit) FILTER (contact_status = 'ok') AS gave_contact,
    count(DISTINCT visit) FILTER (attempt = 'success') AS ordered, count(order_id) AS order_count
FROM (
    SELECT *, [session_id, epoch] AS visit, min(ts) OVER (PARTITION BY session_id, epoch)::DATE AS visit_date
    FROM session_timeline WHERE action NOT IN ('reset', 'lookup_order')
)
GROUP BY visit_date
