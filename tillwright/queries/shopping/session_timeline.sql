-- uses: session_commands, cart_additions, contact_cleansing, confirmation_flags
-- The session's state after each command. A message confirms unless an order came since the latest contact.
WITH carried AS (
    SELECT c.command_id, c.session_id, c.epoch, c.ts, turn, action, coalesce(len(hits), 0) AS hit_count,
        a.status AS add_status, k.status AS contact_status,
        coalesce(action = 'confirm_order' OR is_confirmation, false) AS asks,
        coalesce(last_value(a.cart_lines IGNORE NULLS) OVER visit, 0) AS cart_lines,
        coalesce(last_value(a.cart_total IGNORE NULLS) OVER visit, 0) AS cart_total,
        max({'turn': turn, 'name': k.name, 'phone': k.phone}) FILTER (k.status = 'ok') OVER visit AS customer
    FROM session_commands c
    LEFT JOIN cart_additions a USING (command_id)
    LEFT JOIN contact_cleansing k USING (command_id)
    LEFT JOIN confirmation_flags f USING (command_id)
    WINDOW visit AS (PARTITION BY c.session_id, c.epoch ORDER BY turn)
), counted AS (
    SELECT *, count(*) FILTER (asks AND cart_lines > 0) OVER contact AS served_asks
    FROM carried
    WINDOW contact AS (PARTITION BY session_id, customer.turn ORDER BY turn)
)
SELECT *, customer IS NOT NULL AND served_asks = 0 AS waiting,
    CASE WHEN action = 'confirm_order' OR (asks AND customer IS NOT NULL AND served_asks <= 1) THEN
        CASE WHEN cart_lines = 0 THEN 'empty_cart' WHEN customer IS NULL THEN 'no_contact' ELSE 'success' END
    END AS attempt,
    CASE WHEN attempt = 'success'
        THEN concat_ws('-', 'ORD', strftime(ts, '%Y%m%d%H%M%S'), session_id, command_id) END AS order_id
FROM counted
