SELECT * FROM product WHERE sell_end IS NULL OR sell_end >= TIMESTAMP '2023-11-01'
