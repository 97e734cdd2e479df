WITH messages AS (
    SELECT *, count(*) OVER (PARTITION BY feed, message_id) - 1 AS others,
        (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay
    FROM (
        SELECT 'contest_feed' AS feed, message_id, published_at, received_at FROM contest_feed
        UNION ALL SELECT 'finding_feed', message_id, published_at, received_at FROM finding_feed
    )
    QUALIFY row_number() OVER (PARTITION BY feed, message_id ORDER BY received_at) = 1
)
SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS received_date,
    count(*) AS messages, sum(others)::BIGINT AS copies,
    count(*) FILTER (delay > 86400) AS late, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (published_at IS NULL) AS undated, max(delay) AS longest_delay_seconds
FROM messages
GROUP BY 1, 2
