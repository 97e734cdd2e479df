WITH opening AS (
    SELECT * FROM shown
    WHERE contest_start
        BETWEEN (SELECT min(start_date)::TIMESTAMP FROM dated) AND (SELECT max(start_date)::TIMESTAMP FROM dated)
),
handles AS (
    SELECT sum(usd) AS payout, date_diff('month', min(month_start), max(month_start)) + 1 AS x,
        round_even(sum(usd) / 1000, 0)::HUGEINT AS y
    FROM opening GROUP BY handle_norm
),
view_rows (view_name, amount) AS (
    (SELECT 'top_handles', payout FROM handles ORDER BY payout DESC LIMIT 20)
    UNION ALL (SELECT 'top_contests', sum(usd) FROM opening GROUP BY contest ORDER BY 2 DESC LIMIT 20)
    UNION ALL SELECT 'participation_detail', sum(usd) FROM opening GROUP BY contest, handle
    UNION ALL SELECT 'top_earners_by_month', sum(usd) FROM opening GROUP BY month, handle_norm
        QUALIFY row_number() OVER (PARTITION BY month ORDER BY sum(usd) DESC) <= 20
    UNION ALL SELECT 'top_earners_by_year', sum(usd) FROM opening GROUP BY year, handle_norm
        QUALIFY row_number() OVER (PARTITION BY year ORDER BY sum(usd) DESC) <= 20
    UNION ALL SELECT 'period_payouts', sum(usd) FROM opening GROUP BY GROUPING SETS (month, year)
    UNION ALL SELECT 'period_participants', count(DISTINCT handle_norm) FROM opening
        GROUP BY GROUPING SETS (week, month, year)
    UNION ALL SELECT 'participation_spans', payout FROM handles
    UNION ALL SELECT 'span_payout_segments', count(*) FROM handles WHERE payout >= -1
        GROUP BY x > 3, x > 6, x > 12, x > 24, x > 48, payout > 5000, payout > 20000, payout > 100000, payout > 500000
    UNION ALL SELECT 'span_payout_density', count(*) FROM (
        SELECT least(20, 1 + 20 * (x - min(x) OVER ()) // greatest(max(x) OVER () - min(x) OVER (), 1)) AS x_bin,
            least(18, 1 + 18 * (y - min(y) OVER ()) // greatest(max(y) OVER () - min(y) OVER (), 1)) AS y_bin
        FROM handles
    ) GROUP BY x_bin, y_bin
    UNION ALL SELECT unnest([
        'top_handles', 'top_contests', 'participation_detail', 'top_earners_by_month', 'top_earners_by_year',
        'period_payouts', 'period_participants', 'participation_spans', 'span_payout_segments', 'span_payout_density'
    ]), NULL
)
SELECT view_name, count(amount) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS total
FROM view_rows
GROUP BY view_name
