-- uses: priority_by_load
SELECT product_id, a.line_count - o.line_count AS new_lines, o.order_count AS old_order_count, a.order_count,
    o.revenue AS old_revenue, a.revenue, o.sales_class AS old_sales_class, a.sales_class,
    o.priority_score AS old_priority_score, a.priority_score
FROM priority_by_load a JOIN priority_by_load o USING (product_id)
WHERE a.loads = 'all' AND o.loads = 'old' AND a.line_count > o.line_count
