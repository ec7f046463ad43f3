-- uses: search_hits
SELECT query_id, coalesce(rank, 0) AS rank, if(item_id IS NULL, 'no_results', 'success') AS status,
    count(item_id) OVER (PARTITION BY query_id)::INT AS total_found, item_id, name,
    category || ' > ' || subcategory AS category_path, '$' || round(price, 2) AS price_text,
    stock || ' unidades' AS stock_text, color, size
FROM search_requests LEFT JOIN search_hits USING (query_id)
