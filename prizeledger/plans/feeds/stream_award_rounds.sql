WITH pauses AS (
    SELECT contest, published_at, usd,
        epoch_us(published_at) - lag(epoch_us(published_at)) OVER (PARTITION BY contest ORDER BY published_at) AS pause
    FROM feed_awards WHERE published_at IS NOT NULL
)
SELECT contest, min(published_at) AS round_start, max(published_at) AS round_end,
    count(*) AS findings_count, round(sum(usd), 2)::DOUBLE AS payout_usd
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY contest ORDER BY published_at) AS burst
    FROM pauses
)
GROUP BY contest, burst
