WITH periods AS (
    SELECT filter_id, top_n, handle_norm, usd, unnest(['month', 'year']) AS grain, unnest([month, year]) AS period
    FROM shown_passing
), newest AS (
    SELECT * FROM periods QUALIFY period = max(period) OVER (PARTITION BY filter_id, grain)
), ranked AS (
    SELECT filter_id, top_n, grain, period, handle_norm, sum(usd)::DOUBLE AS usd_amount,
        row_number() OVER (PARTITION BY filter_id, grain ORDER BY sum(usd) DESC, handle_norm)::INTEGER AS position,
        max(sum(usd)) OVER (PARTITION BY filter_id, grain)::DOUBLE AS largest
    FROM newest GROUP BY filter_id, top_n, grain, period, handle_norm
)
SELECT filter_id, grain, period, position, handle_norm, usd_amount,
    least(100, greatest(0, 100 * usd_amount / if(largest > 0, largest, 1))) AS share_of_max
FROM ranked
WHERE position <= least(100, greatest(5, coalesce(top_n, 20)))
