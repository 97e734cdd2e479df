SELECT handle_norm,
    count(*) FILTER (severity = 'high') AS high_issues,
    count(*) FILTER (severity = 'high' AND finders = 1) AS high_solo,
    count(*) FILTER (severity = 'medium') AS med_issues,
    count(*) FILTER (severity = 'medium' AND finders = 1) AS med_solo,
    round(coalesce(sum(paid) FILTER (finders = 1), 0), 2)::DOUBLE AS solo_usd
FROM (
    SELECT handle_norm, severity, sum(usd) AS paid, count(*) OVER (PARTITION BY contest, upper(finding)) AS finders
    FROM eligible WHERE severity IN ('high', 'medium')
    GROUP BY contest, upper(finding), severity, handle_norm
)
GROUP BY handle_norm
