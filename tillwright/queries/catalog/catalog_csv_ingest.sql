WITH present AS (
    SELECT row_no, product_id,
        CASE WHEN COLUMNS(* EXCLUDE (row_no, product_id)) NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN COLUMNS(* EXCLUDE (row_no, product_id)) END
    FROM catalog_feed
), numeric AS (
    SELECT *, [standard_cost, list_price, margin_pct, stock, units_sold, priority_score] AS cells,
        [
            CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN trim(cell) END
            FOR cell IN cells
        ] AS n,
        [CASE WHEN try_cast(cell AS DECIMAL(38, 18)) % 1 = 0 THEN try_cast(cell AS BIGINT) END FOR cell IN n] AS whole
    FROM present
), typed AS (
    SELECT row_no, product_id, product_code, product_name, category, subcategory, color, size,
        try_cast(n[1] AS DECIMAL(19, 4)) AS standard_cost, try_cast(n[2] AS DECIMAL(19, 4)) AS list_price,
        n[3]::DOUBLE AS margin_pct, whole[4] AS stock, whole[5] AS units_sold, sales_class,
        n[6]::DOUBLE AS priority_score, list_count(cells) AS filled
    FROM numeric
)
SELECT * EXCLUDE (filled),
    (filled - list_count([standard_cost, list_price, margin_pct, stock, units_sold, priority_score]))::INT AS bad_cells
FROM typed
