-- uses: session_timeline, cart_totals
SELECT session_id, t.epoch, arg_max(cart_lines, turn) AS line_count, arg_max(cart_total, turn) AS total_amount,
    max(ts) FILTER (add_status IN ('success', 'updated')) AS last_add_at,
    arg_max(customer.name, turn) AS customer_name, arg_max(customer.phone, turn) AS customer_phone,
    t.epoch < any_value(c.epoch) AS was_reset
FROM session_timeline t JOIN cart_totals c USING (session_id)
GROUP BY session_id, t.epoch
HAVING max(cart_lines) > 0 AND count(t.order_id) = 0
