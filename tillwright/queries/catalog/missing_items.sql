SELECT expected AS item_id, if(s.item_id IS NULL, 'no_row', 'no_record') AS problem
FROM (SELECT row_number() OVER () - 1 AS expected FROM product_store)
LEFT JOIN product_store s ON s.item_id = expected
WHERE product_id IS NULL
