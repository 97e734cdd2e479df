SELECT raw.row_no, raw.contest, raw.handle, raw.awardusd,
    string_split(concat_ws(' ',
        CASE WHEN typed.contest IS NULL THEN 'blank_contest' END,
        CASE WHEN typed.handle IS NULL THEN 'blank_handle' END,
        CASE WHEN typed.contest IS NOT NULL AND contestid IS NULL THEN 'orphan' END,
        CASE WHEN contestid IS NOT NULL AND contest_start IS NULL THEN 'undated' END,
        CASE WHEN year < '2020' THEN 'before_min_year' END,
        CASE WHEN contestid IS NOT NULL AND (title || sponsor || repo) IS NULL THEN 'incomplete_contest' END,
        CASE WHEN typed.awardusd IS NULL THEN 'no_usd' END
    ), ' ') AS reasons
FROM findings AS raw
JOIN all_typed AS typed ON typed.origin = 'current' AND typed.row_no = raw.row_no
LEFT JOIN listed ON contestid = typed.contest
WHERE reasons <> ['']
