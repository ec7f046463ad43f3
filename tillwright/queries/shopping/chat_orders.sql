-- uses: session_timeline, cart_additions, cart_resolve
WITH adds AS (
    SELECT a.*, r.name, r.color, r.size, t.turn
    FROM cart_additions a JOIN cart_resolve r USING (command_id) JOIN session_timeline t USING (command_id)
    WHERE line_no IS NOT NULL
)
SELECT order_id, line_no, o.session_id, ts AS created_at, customer.name AS customer_name,
    customer.phone AS customer_phone, item_id, arg_min(a.name, a.turn) AS name, arg_min(color, a.turn) AS color,
    arg_min(size, a.turn) AS size, price, arg_max(line_quantity, a.turn) AS quantity,
    arg_max(subtotal, a.turn) AS subtotal, o.cart_lines AS total_items, o.cart_total AS total_amount,
    'PEN' AS currency, 'pending_payment' AS status
FROM session_timeline o JOIN adds a ON a.session_id = o.session_id AND a.epoch = o.epoch AND a.turn < o.turn
WHERE order_id IS NOT NULL
GROUP BY ALL
