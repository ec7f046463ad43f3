-- uses: session_timeline
SELECT session_id, epoch, cart_lines AS line_count, cart_total AS total_amount,
    customer.name AS customer_name, customer.phone AS customer_phone,
    arg_max(order_id, turn) OVER (PARTITION BY session_id, epoch) AS order_id, waiting
FROM session_timeline
QUALIFY turn = max(turn) OVER (PARTITION BY session_id)
