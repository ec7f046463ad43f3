SELECT 'product' AS table_name, count(*) AS row_count, count(DISTINCT product_id) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT product_id, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM product)
UNION ALL
SELECT 'product_subcategory' AS table_name, count(*) AS row_count, count(DISTINCT subcategory_id) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT subcategory_id, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM product_subcategory)
UNION ALL
SELECT 'product_category' AS table_name, count(*) AS row_count, count(DISTINCT category_id) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT category_id, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM product_category)
UNION ALL
SELECT 'unit_measure' AS table_name, count(*) AS row_count, count(DISTINCT size_unit_code) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT size_unit_code, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM unit_measure)
UNION ALL
SELECT 'product_inventory' AS table_name, count(*) AS row_count, count(DISTINCT product_id) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT product_id, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM product_inventory)
UNION ALL
SELECT 'order_header' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT order_id, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM order_header)
UNION ALL
SELECT 'order_detail' AS table_name, count(*) AS row_count, count(DISTINCT line_id) AS key_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT line_id, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM order_detail)
