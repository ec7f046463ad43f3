-- uses: session_commands
WITH examples AS (
    SELECT [
        [word FOR word IN list_distinct(regexp_extract_all(lower(phrase), '[\pL\p{Nd}]+')) IF word ~ '.*\pL{2}.*']
        FOR phrase IN [query, hits[1].name]
    ] AS sides
    FROM session_commands
    WHERE action = 'search_products' AND len(sides[1]) > 0 AND len(sides[2]) > 0
), pairs AS (
    SELECT word, meaning, count(*) AS searches
    FROM (SELECT word, unnest(sides[2]) AS meaning FROM (SELECT unnest(sides[1]) AS word, sides FROM examples))
    GROUP BY word, meaning
)
SELECT word, meaning, searches, 2 * searches / (asked + shown) AS strength
FROM pairs
JOIN (SELECT word, count(*) AS asked FROM (SELECT unnest(sides[1]) AS word FROM examples) GROUP BY 1) USING (word)
JOIN (SELECT meaning, count(*) AS shown FROM (SELECT unnest(sides[2]) AS meaning FROM examples) GROUP BY 1)
    USING (meaning)
WHERE searches >= 2 AND strength >= 0.3 AND searches / asked >= 0.6
QUALIFY row_number() OVER (PARTITION BY word ORDER BY strength DESC, meaning) = 1
