WITH ranked AS (
    SELECT filter_id, top_n, handle_norm, sum(usd)::DOUBLE AS usd_amount,
        row_number() OVER (PARTITION BY filter_id ORDER BY sum(usd) DESC, handle_norm)::INTEGER AS position,
        max(sum(usd)) OVER (PARTITION BY filter_id)::DOUBLE AS largest
    FROM shown_passing GROUP BY filter_id, top_n, handle_norm
)
SELECT filter_id, position, handle_norm, usd_amount,
    least(100, greatest(0, 100 * usd_amount / if(largest > 0, largest, 1))) AS share_of_max
FROM ranked
WHERE position <= least(100, greatest(5, coalesce(top_n, 20)))
