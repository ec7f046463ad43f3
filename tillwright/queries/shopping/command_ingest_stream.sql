WITH parsed AS (
    SELECT DISTINCT ON (command_id) *, if(json_valid(arguments), arguments, NULL) AS doc,
        CASE tool
            WHEN 'search_products' THEN ['query', 'top_k']
            WHEN 'add_to_cart' THEN ['product_id', 'quantity']
            WHEN 'collect_customer_data' THEN ['raw_input']
            WHEN 'user_message' THEN ['text']
            WHEN 'assistant_message' THEN ['text']
            WHEN 'lookup_order' THEN ['order_id']
            WHEN 'confirm_order' THEN []
            WHEN 'reset' THEN []
        END AS keys
    FROM chat_commands
), checked AS (
    SELECT *,
        CASE
            WHEN keys IS NULL THEN 'unknown_tool'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR false IN [
                CASE
                    WHEN coalesce(json_type(doc, key), 'NULL') = 'NULL' THEN true
                    WHEN key = 'product_id'
                        THEN json_type(doc, key) LIKE '%INT' AND try_cast(doc ->> key AS BIGINT) IS NOT NULL
                    WHEN key IN ('top_k', 'quantity')
                        THEN json_type(doc, key) LIKE '%INT' AND try_cast(doc ->> key AS INT) IS NOT NULL
                    ELSE json_type(doc, key) = 'VARCHAR'
                END
                FOR key IN keys
            ] THEN 'bad_arguments'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', keys, []) AS filled
    FROM parsed
)
SELECT command_id, session_id, ts, received_at, tool, status,
    CASE WHEN 'query' IN filled THEN doc ->> 'query' END AS query,
    CASE WHEN 'top_k' IN filled THEN coalesce((doc ->> 'top_k')::INT, 5) END AS top_k,
    CASE WHEN 'product_id' IN filled THEN (doc ->> 'product_id')::BIGINT END AS product_id,
    CASE WHEN 'quantity' IN filled THEN coalesce((doc ->> 'quantity')::INT, 1) END AS quantity,
    CASE WHEN 'raw_input' IN filled THEN coalesce(doc ->> 'raw_input', '') END AS raw_input,
    CASE WHEN 'text' IN filled THEN doc ->> 'text' END AS text,
    CASE WHEN 'order_id' IN filled THEN doc ->> 'order_id' END AS order_id,
    CASE WHEN status <> 'ok' THEN arguments END AS raw_arguments
FROM checked
