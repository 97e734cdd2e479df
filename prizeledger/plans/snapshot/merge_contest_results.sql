WITH sides AS (
    SELECT origin, contest, handle, prize_money_usd::DOUBLE AS usd, total_reports,
        (contest_report_repo, contest_sponsor, contest_desc, start_date, end_date, prize_pool_usd,
            prize_money_usd, total_reports, high_all, med_all, gas_all) AS content
    FROM all_results
)
SELECT contest, handle,
    CASE WHEN o.origin IS NULL THEN 'insert' WHEN n.origin IS NULL THEN 'delete' ELSE 'update' END AS action,
    o.usd AS old_usd, n.usd AS new_usd, o.total_reports AS old_reports, n.total_reports AS new_reports
FROM (SELECT * FROM sides WHERE origin = 'prior') AS o
FULL JOIN (SELECT * FROM sides WHERE origin = 'current') AS n USING (contest, handle)
WHERE o.content IS DISTINCT FROM n.content
