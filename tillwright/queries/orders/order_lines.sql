-- uses: order_store_upsert
WITH documents AS (
    SELECT order_id, doc, coalesce(json_array_length(doc, '$.items'), 0)::INT AS item_count
    FROM (SELECT order_id, if(json_valid(order_json), order_json, NULL) AS doc FROM order_store_upsert)
    WHERE json_type(doc) = 'OBJECT'
), numbered AS (
    SELECT *, '$.items[' || greatest(line_no - 1, 0) || '].' AS item
    FROM (SELECT *, unnest(generate_series(least(item_count, 1), item_count))::INT AS line_no FROM documents)
), fields AS (
    SELECT order_id, line_no,
        [
            if(json_type(doc, path) = 'VARCHAR', doc ->> path, 'N/A')
            FOR path IN [
                '$.customer.name', '$.customer.phone', '$.status', '$.created_at',
                item || 'name', item || 'color', item || 'size'
            ]
        ] AS texts,
        [
            CASE WHEN json_type(doc, path) LIKE '%INT' THEN try_cast(doc ->> path AS BIGINT) END
            FOR path IN [item || 'item_id', item || 'quantity']
        ] AS integers,
        [
            CASE WHEN json_type(doc, path) <> 'VARCHAR' THEN try_cast(doc ->> path AS DECIMAL(28, 4)) END
            FOR path IN [item || 'price', item || 'subtotal', '$.total_amount']
        ] AS amounts
    FROM numbered
)
SELECT order_id, line_no, texts[1] AS customer_name, texts[2] AS customer_phone, integers[1] AS item_id,
    if(line_no > 0, texts[5], NULL) AS name, if(line_no > 0, texts[6], NULL) AS color,
    if(line_no > 0, texts[7], NULL) AS size, try_cast(amounts[1] AS DECIMAL(19, 4)) AS price,
    integers[2] AS quantity, amounts[2] AS subtotal, coalesce(amounts[3], 0) AS total_amount,
    upper(texts[3]) AS status, texts[4][1:19] AS created_text
FROM fields
