WITH phases (phase, origin) AS (
    VALUES ('before', 'prior'), ('stopped', 'prior'), ('restarted', 'current'), ('repeated', 'current')
),
stored_rows (origin, table_name, usd) AS (
    SELECT origin, 'contests', NULL FROM all_listed
    UNION ALL SELECT origin, 'findings', usd FROM all_kept
    UNION ALL SELECT origin, 'contest_results', prize_money_usd::DECIMAL(38, 10) FROM all_results
    UNION ALL SELECT origin, 'leaderboard_snapshots', round(sum(usd), 2)::DECIMAL(38, 10)
        FROM all_joined WHERE year >= '2020' GROUP BY origin, handle
),
expected AS (
    SELECT *, unnest(['contests', 'findings', 'contest_results', 'leaderboard_snapshots']) AS table_name FROM phases
)
SELECT phase, table_name, count(stored_rows.origin) AS row_count,
    CASE WHEN table_name <> 'contests' THEN coalesce(sum(usd), 0)::DOUBLE END AS usd_total
FROM expected LEFT JOIN stored_rows USING (origin, table_name)
GROUP BY phase, table_name
UNION ALL
SELECT phase, 'import_meta', 5, NULL FROM phases
