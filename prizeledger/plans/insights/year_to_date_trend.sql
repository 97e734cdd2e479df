WITH years AS (
    SELECT year, (SELECT strftime(max(start_date), '%m-%d') FROM dated) AS through,
        round(sum(usd), 2) AS payout_usd, count(*) AS findings_count, count(DISTINCT handle_norm) AS unique_handles
    FROM dated
    WHERE strftime(start_date, '%m-%d') <= (SELECT strftime(max(start_date), '%m-%d') FROM dated)
    GROUP BY year
)
SELECT this.* REPLACE (this.payout_usd::DOUBLE AS payout_usd),
    100 * (this.payout_usd - previous.payout_usd)::DOUBLE / nullif(abs(previous.payout_usd), 0)::DOUBLE
        AS payout_change_pct
FROM years AS this LEFT JOIN years AS previous ON previous.year::INTEGER = this.year::INTEGER - 1
