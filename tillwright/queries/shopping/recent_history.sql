-- uses: session_commands
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY turn)::INT AS position,
    command_id, ts, split_part(action, '_', 1) AS role, text
FROM (
    FROM (FROM session_commands QUALIFY epoch = max(epoch) OVER (PARTITION BY session_id))
    WHERE action IN ('user_message', 'assistant_message')
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn DESC) <= 20
)
