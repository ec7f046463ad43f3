-- uses: order_lookup, order_lines, order_store_upsert
WITH emails AS (
    SELECT order_id, customer_email AS flat_email, if(json_valid(order_json), order_json, NULL) AS doc,
        if(json_type(doc, '$.customer.email') = 'VARCHAR', doc ->> '$.customer.email', NULL) AS document_email
    FROM order_store_upsert
)
SELECT command_id, coalesce(line_no, 0) AS line_no, order_id, source, o.customer_name, o.customer_phone,
    nullif(if(source = 'document', document_email, flat_email), '') AS customer_email, item_count,
    item_id, name, color, size, price, quantity, subtotal, o.total_amount, o.status, o.created_text
FROM order_lookup o LEFT JOIN order_lines USING (order_id) LEFT JOIN emails USING (order_id)
