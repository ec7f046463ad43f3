-- uses: order_store_upsert, order_lines
SELECT order_id, coalesce(total_amount, 0) AS flat_total, doc_total, lines_total, item_count,
    CASE
        WHEN order_json IS NULL THEN 'no_document'
        WHEN item_count IS NULL THEN 'broken_document'
        WHEN coalesce(total_items, 0) <> item_count THEN 'item_count'
        WHEN abs(flat_total - doc_total) > 0.01 THEN 'flat_total'
        WHEN abs(lines_total - doc_total) > 0.01 THEN 'lines_total'
        WHEN coalesce(upper(status), 'N/A') <> doc_status THEN 'status'
        ELSE 'ok'
    END AS verdict
FROM order_store_upsert
LEFT JOIN (
    SELECT order_id, total_amount AS doc_total, status AS doc_status, max(line_no) AS item_count,
        coalesce(sum(subtotal), 0)::DECIMAL(28, 4) AS lines_total
    FROM order_lines GROUP BY ALL
) USING (order_id)
