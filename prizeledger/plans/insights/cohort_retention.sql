WITH members AS (
    SELECT handle_norm, min(month_start) AS cohort, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM dated GROUP BY handle_norm
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month_start)::INTEGER AS months_since,
    cohort_size, count(DISTINCT handle_norm) AS active_handles,
    100 * active_handles / cohort_size AS retention_pct, round(sum(usd), 2)::DOUBLE AS payout_usd
FROM dated JOIN members USING (handle_norm)
GROUP BY cohort, month_start, cohort_size
