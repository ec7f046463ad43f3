SELECT order_id, customer_name, customer_phone, coalesce(customer_email, '') AS customer_email,
    coalesce(customer_address, '') AS customer_address, total_amount, total_items, status, created_at, order_json,
    write_id, count(DISTINCT write_id) OVER (PARTITION BY order_id) AS write_count
FROM order_writes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY write_id DESC) = 1
