SELECT 'contests' AS table_name, count(*) AS row_count,
    NULL::BIGINT AS max_id, NULL::BIGINT AS handles, NULL::DOUBLE AS usd_total
FROM listed
UNION ALL
SELECT 'findings', count(*), count(*), count(DISTINCT handle), coalesce(sum(usd), 0)::DOUBLE FROM kept
UNION ALL
SELECT 'contest_results', count(*), count(*), count(DISTINCT handle), coalesce(sum(prize_money_usd), 0)::DOUBLE
FROM results
UNION ALL
SELECT 'leaderboard_snapshots', count(*), count(*), count(*), coalesce(sum(prize), 0)::DOUBLE
FROM (SELECT round(sum(usd), 2) AS prize FROM eligible GROUP BY handle)
UNION ALL
SELECT 'import_meta', 5, NULL, NULL, NULL
