SELECT contest, handle, finding,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
    old_rows, new_rows, old_sum::DOUBLE AS old_usd, new_sum::DOUBLE AS new_usd
FROM (
    SELECT contest, handle, coalesce(finding, '') AS finding,
        count(*) FILTER (origin = 'prior') AS old_rows,
        count(*) FILTER (origin = 'current') AS new_rows,
        coalesce(sum(usd) FILTER (origin = 'prior'), 0) AS old_sum,
        coalesce(sum(usd) FILTER (origin = 'current'), 0) AS new_sum
    FROM all_kept GROUP BY ALL
)
WHERE old_rows <> new_rows OR old_sum <> new_sum
