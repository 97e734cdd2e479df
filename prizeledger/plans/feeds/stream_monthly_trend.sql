SELECT month, round(sum(usd), 2)::DOUBLE AS payout_usd,
    count(*) AS findings_count, count(DISTINCT handle_norm) AS unique_handles
FROM dated
GROUP BY month
