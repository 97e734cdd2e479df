WITH raw_cells AS (
    SELECT 'contests' AS table_name, column_name, raw, 1 AS cell
    FROM contests UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'findings', column_name, raw, 1
    FROM findings UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'contests', column_name, NULL, NULL FROM (DESCRIBE contests)
    UNION ALL SELECT 'findings', column_name, NULL, NULL FROM (DESCRIBE findings) WHERE column_name <> 'row_no'
),
cells AS (
    SELECT *,
        nullif(regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value
    FROM raw_cells
)
SELECT table_name, column_name, count(cell) AS row_count,
    count(cell) FILTER (value IS NULL) AS blank_count,
    count(*) FILTER (value <> raw) AS padded_count,
    CASE
        WHEN column_name IN ('start_time', 'end_time') THEN count(value) - count(parsed)
        WHEN column_name IN ('score', 'pie', 'split', 'slice', 'award', 'awardusd') THEN count(value) - count(money)
    END AS unreadable_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(max(length(value)), 0)::INTEGER AS max_length
FROM cells LEFT JOIN times ON times.text = value LEFT JOIN numbers ON numbers.text = value
GROUP BY table_name, column_name
