SELECT year, sponsor, coin, round(sum(usd), 2)::DOUBLE AS payout_usd,
    count(*) AS findings_count, count(DISTINCT handle_norm) AS unique_handles
FROM (SELECT * REPLACE (coalesce(sponsor, 'Unknown') AS sponsor) FROM dated)
GROUP BY CUBE (year, sponsor, coin)
HAVING count(*) > 0
