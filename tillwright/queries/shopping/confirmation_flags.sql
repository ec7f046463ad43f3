-- uses: session_commands
SELECT command_id, session_id,
    regexp_matches(said, 'sí|si|confirmo|ok|dale|yes|afirmativo|correcto') AS is_confirmation,
    regexp_matches(said, '(^|[^\pL\p{Nd}])(sí|si|confirmo|ok|dale|yes|afirmativo|correcto)([^\pL\p{Nd}]|$)')
        AS whole_word
FROM (SELECT *, lower(coalesce(text, '')) AS said FROM session_commands WHERE action = 'user_message')
