-- uses: session_timeline
SELECT command_id, session_id,
    CASE
        WHEN action IS NULL THEN 'error'
        WHEN action = 'search_products' THEN if(hit_count > 0, 'success', 'no_results')
        WHEN action = 'add_to_cart' THEN add_status
        WHEN action = 'collect_customer_data' THEN if(contact_status = 'ok', 'success', 'error')
        WHEN attempt IS NOT NULL THEN if(attempt = 'success', 'success', 'error')
        ELSE 'none'
    END AS outcome,
    order_id, cart_lines, cart_total
FROM session_timeline
