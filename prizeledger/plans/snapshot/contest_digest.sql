WITH lines AS (
    SELECT contestid, slug, week, count(handle) AS awards, count(*) FILTER (severity = 'high') AS high_awards,
        list_transform([pool, coalesce(sum(usd), 0)], lambda x: if(x < 0, '-$', '$') || CASE
            WHEN abs(x) >= 1000000000 THEN round(round(abs(x), -7) * 0.000000001, 2) || 'b'
            WHEN abs(x) >= 1000000 THEN round(abs(x) * 0.000001, 2) || 'm'
            WHEN abs(x) >= 1000 THEN round(abs(x) * 0.001, 2) || 'k'
            ELSE round(abs(x), 2)::VARCHAR
        END) AS labels
    FROM listed LEFT JOIN kept ON contest = contestid
    GROUP BY contestid, slug, week, pool
)
SELECT contestid AS contest, slug AS repo_slug, week, labels[1] AS pool_label, labels[2] AS payout_label, awards,
    high_awards
FROM lines
