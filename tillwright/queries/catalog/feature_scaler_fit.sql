-- uses: cleaned_catalogs
SELECT unnest(['list_price', 'margin_pct', 'stock', 'units_sold', 'priority_score']) AS feature,
    unnest([1, 2, 3, 4, 5]) AS position, count(*) AS row_count,
    coalesce(unnest(any_value(means)), 0) AS mean, coalesce(nullif(unnest(any_value(deviations)), 0), 1) AS scale
FROM cleaned_catalogs
WHERE origin = 'feed'
