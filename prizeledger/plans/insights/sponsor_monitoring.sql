WITH years AS (
    SELECT coalesce(sponsor, 'Unknown') AS sponsor, year,
        count(DISTINCT contest) AS contests_count, count(DISTINCT handle_norm) AS unique_handles,
        count(*) AS findings_count, round(sum(usd), 2) AS payout_usd,
        100 * count(*) FILTER (severity = 'high') / count(*) AS high_pct,
        count(DISTINCT (contest, upper(finding))) FILTER (severity = 'high') AS high_issues
    FROM dated GROUP BY ALL
)
SELECT this.* REPLACE (this.payout_usd::DOUBLE AS payout_usd),
    this.payout_usd::DOUBLE / nullif(this.high_issues, 0) AS usd_per_high_issue,
    (this.payout_usd - previous.payout_usd)::DOUBLE AS payout_change_usd
FROM years AS this
LEFT JOIN years AS previous ON previous.sponsor = this.sponsor AND previous.year::INTEGER = this.year::INTEGER - 1
