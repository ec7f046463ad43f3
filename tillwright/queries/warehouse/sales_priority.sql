-- uses: priority_by_load
SELECT * EXCLUDE (loads, line_count, revenue) FROM priority_by_load WHERE loads = 'all'
