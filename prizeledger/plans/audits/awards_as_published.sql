WITH openers AS (
    SELECT *, (title, sponsor, details, start_time, end_time, amount, repo, findingsrepo, hide, league) AS content
    FROM all_listed WHERE origin = 'feed' AND published_at IS NOT NULL
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY contestid ORDER BY published_at, message_id)
),
versions AS (
    SELECT contestid, row_number() OVER (PARTITION BY contestid ORDER BY published_at, message_id) AS version_no,
        published_at AS valid_from, title, sponsor
    FROM openers
    UNION ALL SELECT contestid, 0, '-infinity'::TIMESTAMPTZ, title, sponsor FROM listed
)
SELECT message_id, published_at, contest, handle, awardusd, version_no::INTEGER AS version_no, title, sponsor
FROM feed_awards LEFT JOIN versions ON contestid = contest AND valid_from <= published_at
WHERE published_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY version_no DESC) = 1
