-- uses: session_timeline
SELECT command_id, session_id, epoch, ts, if(action = 'confirm_order', 'tool', 'message') AS source,
    attempt AS status, order_id, cart_lines, cart_total
FROM session_timeline
WHERE attempt IS NOT NULL
