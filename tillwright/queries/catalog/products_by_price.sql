SELECT item_id, row_number() OVER (ORDER BY list_price, item_id) AS position, product_id, list_price
FROM product_store
WHERE product_id IS NOT NULL AND list_price IS NOT NULL
