-- uses: order_lines, item_id_map
SELECT order_id, line_no, l.item_id AS old_item_id, s.product_id, m.item_id AS new_item_id,
    CASE
        WHEN l.item_id IS NULL THEN 'no_item'
        WHEN s.product_id IS NULL THEN 'no_record'
        WHEN m.item_id IS NULL THEN 'not_in_catalog'
        ELSE 'linked'
    END AS status,
    quantity, subtotal
FROM order_lines l
LEFT JOIN product_store s ON s.item_id = l.item_id
LEFT JOIN item_id_map m ON m.product_id = s.product_id
WHERE line_no > 0
