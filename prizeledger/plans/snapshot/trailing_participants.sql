SELECT strftime(month_end, '%Y-%m') AS month, days, count(DISTINCT handle_norm) AS participants
FROM shown, (VALUES (30), (90), (365)) AS lengths(days), (
    SELECT last_day(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))) AS month_end
    FROM shown
)
WHERE start_date BETWEEN month_end - days + 1 AND month_end
GROUP BY month_end, days
