SELECT contestid, pool::DOUBLE AS prize_pool_usd, findings_count, paid::DOUBLE AS paid_usd,
    paid::DOUBLE / nullif(pool, 0)::DOUBLE AS paid_ratio,
    CASE
        WHEN findings_count = 0 THEN 'no_findings'
        WHEN coalesce(pool, 0) = 0 THEN 'no_pool'
        WHEN paid > pool * 1.01 THEN 'over'
        WHEN paid < pool * 0.99 THEN 'under'
        ELSE 'matched'
    END AS status
FROM (
    SELECT contestid, pool, count(usd) AS findings_count, round(coalesce(sum(usd), 0), 2) AS paid
    FROM listed LEFT JOIN kept ON contest = contestid GROUP BY contestid, pool
)
