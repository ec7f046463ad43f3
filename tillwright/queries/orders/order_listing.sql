-- uses: order_summaries
SELECT order_id, row_number() OVER (ORDER BY order_id DESC) AS position, source, customer_name, total_amount,
    created_text
FROM order_summaries
WHERE order_id LIKE 'ORD-%'
