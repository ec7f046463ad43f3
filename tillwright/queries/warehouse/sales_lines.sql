SELECT line_id, order_id, order_date, product_id, quantity, unit_price, discount, line_total
FROM order_detail JOIN order_header USING (order_id)
WHERE order_date >= TIMESTAMP '2013-01-01'
