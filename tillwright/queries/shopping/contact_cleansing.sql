-- uses: session_commands
WITH spaced AS (
    SELECT command_id, session_id, trim(regexp_replace(raw_input, '[\s\v\x85\pZ]+', ' ', 'g')) AS given
    FROM session_commands WHERE action = 'collect_customer_data'
), readings AS (
    SELECT *, regexp_extract(given, '\p{Nd}{9,11}$') AS ending, [
        reading FOR reading IN [
            [trim(split_part(given, ',', 1)), regexp_replace(split_part(given, ',', 2), '\P{Nd}', '', 'g')[1:11]],
            [trim(given[1:length(given) - length(ending)]), ending]
        ] IF reading[1] <> '' AND length(reading[2]) >= 9
    ][1] AS parts
    FROM spaced
)
SELECT command_id, session_id,
    coalesce(array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN split(regexp_replace(parts[1], '(?i)^(nombre|name|client|cliente) ?: ?', ''), ' ')
    ], ' '), '') AS name,
    coalesce(if(length(parts[2]) > 9 AND parts[2] LIKE '51%', parts[2][3:], parts[2]), '') AS phone,
    CASE
        WHEN name = '' OR phone = '' THEN 'unparsed'
        WHEN length(name) < 2 THEN 'name_too_short'
        WHEN length(phone) < 9 THEN 'phone_too_short'
        ELSE 'ok'
    END AS status
FROM readings
