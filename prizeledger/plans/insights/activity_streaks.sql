WITH months AS (
    SELECT handle_norm, month, month_start,
        month_start - to_months(row_number() OVER (PARTITION BY handle_norm ORDER BY month)::INTEGER) AS streak
    FROM (SELECT DISTINCT handle_norm, month, month_start FROM dated)
),
runs AS (
    SELECT handle_norm, count(*) AS months, min(month) AS run_from, max(month) AS run_to,
        date_diff('month', lag(max(month_start)) OVER (PARTITION BY handle_norm ORDER BY streak), min(month_start)) - 1
            AS gap
    FROM months GROUP BY handle_norm, streak
)
SELECT handle_norm, count(*)::INTEGER AS streaks, max(months)::INTEGER AS longest_months,
    first(run_from ORDER BY months DESC, run_from) AS longest_from,
    first(run_to ORDER BY months DESC, run_from) AS longest_to,
    coalesce(max(gap), 0)::INTEGER AS longest_gap_months
FROM runs
GROUP BY handle_norm
