SELECT contest, handle, handle_norm,
    title AS contest_title, sponsor AS contest_sponsor, repo AS contest_report_repo, contest_start,
    sum(native)::DOUBLE AS native_amount, sum(usd)::DOUBLE AS usd_amount, count(finding) AS total_reports,
    count(*) FILTER (severity = 'high') AS high_all,
    count(*) FILTER (severity = 'medium') AS med_all,
    count(*) FILTER (severity = 'gas') AS gas_all,
    list(coin ORDER BY row_no) AS coins
FROM shown
GROUP BY ALL
