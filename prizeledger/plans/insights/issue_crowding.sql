SELECT year, severity, count(*) AS issues, avg(finders) AS finders_per_issue, max(finders) AS most_finders,
    100 * count(*) FILTER (finders = 1) / count(*) AS solo_pct, sum(paid)::DOUBLE / sum(finders) AS usd_per_find
FROM (
    SELECT year, severity, count(DISTINCT handle_norm) AS finders, sum(usd) AS paid
    FROM dated WHERE finding IS NOT NULL GROUP BY year, severity, contest, upper(finding)
)
GROUP BY year, severity
