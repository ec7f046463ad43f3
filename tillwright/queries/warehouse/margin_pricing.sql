-- uses: listed_products
WITH units AS (
    SELECT *, ((list_price - standard_cost) * 10000)::HUGEINT * sign(list_price) AS gain,
        nullif(abs(list_price * 10000)::HUGEINT, 0) AS price
    FROM listed_products
), shares AS (
    SELECT *, [sign(gain) * ((200 * pct * abs(gain) + price) // (2 * price)) / 100 FOR pct IN [100, 30, 70]] AS pcts
    FROM units
)
SELECT product_id, round(list_price - standard_cost, 2)::DOUBLE AS margin_amount, pcts[1] AS margin_pct,
    CASE WHEN 2 * gain >= price THEN 'Margen_Alto' WHEN 10 * gain >= 3 * price THEN 'Margen_Medio'
        ELSE 'Margen_Bajo' END AS margin_class,
    pcts[2] AS suggested_min_pct, pcts[3] AS suggested_max_pct,
    round_even(list_price::DOUBLE * (1 - suggested_min_pct / 100) * 100, 0) / 100 AS price_at_min_discount,
    round_even(list_price::DOUBLE * (1 - suggested_max_pct / 100) * 100, 0) / 100 AS price_at_max_discount,
    round_even((price_at_min_discount - standard_cost::DOUBLE) * 100, 0) / 100 AS profit_at_min_discount,
    round_even((price_at_max_discount - standard_cost::DOUBLE) * 100, 0) / 100 AS profit_at_max_discount
FROM shares
