WITH messages AS (
    SELECT *, (title, sponsor, details, start_time, end_time, amount, repo, findingsrepo, hide, league) AS content
    FROM all_listed WHERE origin = 'feed' AND published_at IS NOT NULL
),
openers AS (
    SELECT * FROM messages
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY contestid ORDER BY published_at, message_id)
)
SELECT contestid, (row_number() OVER history)::INTEGER AS version_no, message_id, title, sponsor, start_time, amount,
    published_at AS valid_from, lead(published_at) OVER history AS valid_to
FROM openers
WINDOW history AS (PARTITION BY contestid ORDER BY published_at, message_id)
