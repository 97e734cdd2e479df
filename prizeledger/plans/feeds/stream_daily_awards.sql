SELECT make_timestamp(epoch_us(published_at))::DATE AS published_date,
    count(*) FILTER (NOT is_late) AS on_time_count,
    round(coalesce(sum(usd) FILTER (NOT is_late), 0), 2)::DOUBLE AS on_time_usd,
    count(*) FILTER (is_late) AS late_count,
    round(coalesce(sum(usd) FILTER (is_late), 0), 2)::DOUBLE AS late_usd
FROM (SELECT *, epoch_us(received_at) - epoch_us(published_at) > 86400000000 AS is_late FROM feed_awards)
WHERE published_at IS NOT NULL
GROUP BY published_date
