SELECT contestid IS NOT NULL AS matched, coalesce(sponsor, 'Unknown') AS sponsor,
    count(DISTINCT contest) AS contests_count, count(*) AS findings_count, round(sum(usd), 2)::DOUBLE AS payout_usd
FROM feed_awards LEFT JOIN revised_contests ON contestid = contest
GROUP BY 1, 2
