-- uses: sellable_products, inventory_valuation, margin_pricing, sales_priority, sales_by_load
SELECT product_id, product_code, product_name, category, subcategory, color, size, weight, size_unit,
    product_line, product_class, style, standard_cost, list_price, margin_amount, margin_pct,
    p.stock, stock_value_cost, stock_value_list, location_count, inventory_status, sourcing,
    days_to_manufacture, reorder_point, safety_stock, p.order_count, p.units_sold,
    coalesce(avg_sold_price, 0) AS avg_sold_price, coalesce(min_sold_price, 0) AS min_sold_price,
    coalesce(max_sold_price, 0) AS max_sold_price, coalesce(revenue, 0) AS revenue,
    coalesce(avg_discount_pct, 0) AS avg_discount_pct, coalesce(max_discount_pct, 0) AS max_discount_pct,
    suggested_min_pct, suggested_max_pct, turnover, days_since_sale,
    sell_start_date, sell_end_date, discontinued_date, first_sale_date, last_sale_date, sales_class, margin_class,
    price_at_min_discount, price_at_max_discount, profit_at_min_discount, profit_at_max_discount,
    revenue_potential, priority_score,
    row_number() OVER (ORDER BY coalesce(exact_revenue, 0) DESC, p.stock DESC, product_id) - 1 AS catalog_pos,
    (catalog_pos // 10000 + 1)::INT AS chunk_no
FROM sellable_products
JOIN inventory_valuation USING (product_id)
JOIN margin_pricing USING (product_id)
JOIN sales_priority p USING (product_id)
LEFT JOIN (FROM sales_by_load WHERE loads = 'all') USING (product_id)
