-- uses: command_ingest_stream
-- Each command with its hits, its turn in the session, and its tool as `action` if it is ok.
SELECT c.*, hits, CASE WHEN status = 'ok' THEN tool END AS action, row_number() OVER session AS turn,
    (count(*) FILTER (status = 'ok' AND tool = 'reset') OVER session)::INT AS epoch
FROM command_ingest_stream c
JOIN (SELECT DISTINCT ON (command_id) command_id, hits FROM chat_commands) USING (command_id)
WINDOW session AS (PARTITION BY session_id ORDER BY ts, command_id)
