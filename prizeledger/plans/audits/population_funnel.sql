WITH members AS (
    SELECT 'raw' AS population, contest, handle_norm, usd FROM all_typed WHERE origin = 'current'
    UNION ALL SELECT 'kept', contest, handle_norm, usd FROM kept
    UNION ALL SELECT 'joined', contest, handle_norm, usd FROM joined
    UNION ALL SELECT 'dated', contest, handle_norm, usd FROM dated
    UNION ALL SELECT 'eligible', contest, handle_norm, usd FROM eligible
    UNION ALL SELECT 'shown', contest, handle_norm, usd FROM shown
    UNION ALL SELECT unnest(['raw', 'kept', 'joined', 'dated', 'eligible', 'shown']), NULL, NULL, NULL
)
SELECT population, count(usd) AS findings_count, count(DISTINCT contest) AS contests_count,
    count(DISTINCT handle_norm) AS unique_handles, round(coalesce(sum(usd), 0), 2)::DOUBLE AS payout_usd
FROM members
GROUP BY population
