SELECT 'contests' AS table_name, count(*) AS rows_read, count(contestid) AS rows_stored,
    rows_read - rows_stored AS rows_dropped, rows_dropped AS blank_contest, NULL::BIGINT AS blank_handle
FROM trimmed_contests WHERE origin = 'current'
UNION ALL
SELECT 'findings', count(*), count(contest || handle), count(*) - count(contest || handle),
    count(*) - count(contest), count(*) - count(handle)
FROM trimmed_findings WHERE origin = 'current'
