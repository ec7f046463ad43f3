-- uses: order_summaries, session_commands
SELECT command_id, order_id, coalesce(source, 'missing') AS source, customer_name, customer_phone, item_count,
    total_amount, status, created_text
FROM (
    SELECT command_id, regexp_replace(coalesce(c.order_id, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS typed,
        if(typed LIKE 'ORD-%', typed, 'ORD-' || typed) AS order_id
    FROM session_commands c WHERE action = 'lookup_order'
)
LEFT JOIN order_summaries USING (order_id)
