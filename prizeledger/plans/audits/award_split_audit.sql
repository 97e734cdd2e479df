SELECT contest, upper(finding) AS finding, count(*) AS award_rows, finders,
    count(*) FILTER (split <> finders) AS wrong_split_rows,
    count(*) FILTER (round(abs(slice - pie / nullif(split, 0)), 12) > 0.001) AS wrong_slice_rows
FROM (
    SELECT *, count(DISTINCT handle_norm) OVER (PARTITION BY contest, upper(finding)) AS finders
    FROM kept WHERE finding IS NOT NULL
)
GROUP BY 1, 2, finders
HAVING award_rows > finders OR wrong_split_rows > 0 OR wrong_slice_rows > 0
