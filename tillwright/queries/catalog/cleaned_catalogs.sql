-- uses: catalog_csv_ingest, catalog_validation, catalog_export
-- The shop's feed and the warehouse's export, each cleaned, binned, described and standardized on its own.
WITH exported AS (
    SELECT catalog_pos AS row_no, product_id, standard_cost::DECIMAL(19, 4) AS standard_cost,
        list_price::DECIMAL(19, 4) AS list_price, margin_pct, stock, units_sold, sales_class, priority_score,
        CASE WHEN COLUMNS('^(product_code|product_name|category|subcategory|color|size)$') NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN COLUMNS('^(product_code|product_name|category|subcategory|color|size)$') END
    FROM catalog_export
), valid AS (
    SELECT 'feed' AS origin, * FROM catalog_csv_ingest
    WHERE row_no IN (SELECT row_no FROM catalog_validation WHERE verdict = 'ok')
    UNION ALL BY NAME
    SELECT 'export' AS origin, * FROM exported
    WHERE list_price > 0 AND product_code || product_name || category || subcategory IS NOT NULL
), titled AS (
    SELECT *, [
        coalesce(array_to_string([
            upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(
                regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
            )
        ], ''), '')
        FOR label IN [product_name, category, subcategory]
    ] AS titles
    FROM valid
), edges AS (
    -- Five times each quintile, which keeps the interpolation in whole numbers.
    SELECT origin, [
        (5 - fifths % 5) * sold[fifths // 5 + 1] + fifths % 5 * coalesce(sold[fifths // 5 + 2], 0)
        FOR fifths IN [(len(sold) - 1) * cut FOR cut IN [1, 2, 3, 4]]
    ] AS edges
    FROM (
        SELECT origin, list(units_sold::HUGEINT ORDER BY units_sold) AS sold
        FROM valid WHERE units_sold IS NOT NULL GROUP BY origin
    )
), cleaned AS (
    SELECT titled.* REPLACE (titles[1] AS product_name, titles[2] AS category, titles[3] AS subcategory),
        list_sum([(edge < 5 * units_sold::HUGEINT)::INT FOR edge IN edges])::INT AS bin,
        [coalesce(value, 0) FOR value IN [list_price::DOUBLE, margin_pct, stock, units_sold, priority_score]] AS x
    FROM titled LEFT JOIN edges USING (origin)
)
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY row_no) - 1 AS item_id,
    list_price::DOUBLE / if(standard_cost = 0, 1, standard_cost)::DOUBLE AS price_cost_ratio,
    ['Muy_Lenta', 'Lenta', 'Media', 'Rápida', 'Muy_Rápida'][bin + 1] AS sales_velocity,
    concat_ws(
        ' ',
        CASE category WHEN 'Bikes' THEN 'bicicleta' WHEN 'Accessories' THEN 'accesorio' WHEN 'Clothing' THEN 'ropa'
            WHEN 'Components' THEN 'componente' ELSE lower(category) END,
        CASE subcategory WHEN 'Mountain Bikes' THEN 'de montaña' WHEN 'Road Bikes' THEN 'de ruta'
            WHEN 'Touring Bikes' THEN 'de turismo' WHEN 'Helmets' THEN 'casco' WHEN 'Gloves' THEN 'guantes'
            WHEN 'Jerseys' THEN 'jersey' ELSE lower(subcategory) END,
        product_name,
        'color ' || CASE color WHEN 'Black' THEN 'negro' WHEN 'White' THEN 'blanco' WHEN 'Red' THEN 'rojo'
            WHEN 'Blue' THEN 'azul' WHEN 'Yellow' THEN 'amarillo' WHEN 'Silver' THEN 'plateado' ELSE lower(color) END,
        'talla ' || size,
        CASE sales_class WHEN 'High' THEN 'más vendido' WHEN 'Medium' THEN 'venta regular'
            WHEN 'Low' THEN 'venta ocasional' ELSE lower(sales_class) END
    ) AS description,
    [avg(x[1]) OVER o, avg(x[2]) OVER o, avg(x[3]) OVER o, avg(x[4]) OVER o, avg(x[5]) OVER o] AS means,
    [
        stddev_pop(x[1]) OVER o, stddev_pop(x[2]) OVER o, stddev_pop(x[3]) OVER o,
        stddev_pop(x[4]) OVER o, stddev_pop(x[5]) OVER o
    ] AS deviations
FROM cleaned
WINDOW o AS (PARTITION BY origin)
