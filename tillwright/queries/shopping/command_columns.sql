-- uses: session_commands
SELECT command_id, session_id, ts, epoch, tool, status, query, top_k, product_id, quantity, raw_input, text, order_id
FROM session_commands
