-- uses: sales_by_load
SELECT * EXCLUDE (loads, line_count, exact_revenue) FROM sales_by_load WHERE loads = 'all'
