-- uses: order_store_upsert, missing_items
SELECT (SELECT count(*) FROM product_store) AS indexed_count, count(*) AS product_count,
    min(item_id) AS min_item_id, max(item_id) AS max_item_id, coalesce(min(item_id, 10), []) AS lowest_ids,
    (SELECT count(*) FROM missing_items) AS missing_count, (SELECT count(*) FROM order_store_upsert) AS order_count,
    (SELECT order_id FROM order_store_upsert ORDER BY created_at DESC NULLS LAST, order_id DESC LIMIT 1)
        AS latest_order_id
FROM product_store
WHERE product_id IS NOT NULL
