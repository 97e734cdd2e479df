SELECT month, upper(coin) AS coin, count(*) AS findings_count,
    sum(native)::DOUBLE AS native_amount, round(sum(usd), 2)::DOUBLE AS payout_usd,
    (sum(usd) FILTER (quoted))::DOUBLE / nullif(sum(native) FILTER (quoted), 0)::DOUBLE AS usd_per_coin,
    100 * payout_usd / nullif(sum(round(sum(usd), 2)) OVER (PARTITION BY month), 0)::DOUBLE AS share_pct
FROM (SELECT *, award IS NOT NULL AND awardusd IS NOT NULL AS quoted FROM dated)
GROUP BY 1, 2
