-- uses: catalog_export
SELECT ['subcategory', 'category', 'total'][grouping(c) + grouping(s) + 1] AS level,
    coalesce(c, 'ALL') AS category, coalesce(s, 'ALL') AS subcategory,
    count(*) AS product_count, count(*) FILTER (stock > 0) AS in_stock_count,
    coalesce(sum(stock_value_cost::DECIMAL(38, 2)), 0)::DOUBLE AS stock_value_cost,
    coalesce(sum(stock_value_list::DECIMAL(38, 2)), 0)::DOUBLE AS stock_value_list,
    sum(margin_pct::DECIMAL(38, 2))::DOUBLE / count(margin_pct) AS avg_margin_pct,
    sum(avg_discount_pct::DECIMAL(38, 2))::DOUBLE / count(*) AS avg_discount_pct,
    sum(revenue::DECIMAL(38, 2))::DOUBLE AS revenue
FROM (SELECT *, coalesce(category, 'N/A') AS c, coalesce(subcategory, 'N/A') AS s FROM catalog_export)
GROUP BY ROLLUP (c, s)
HAVING count(*) > 0
