WITH timeframes (timeframe, period_start, period_end) AS (
    SELECT DISTINCT year, (year || '-01-01')::DATE, (year || '-12-31')::DATE FROM eligible
    UNION ALL SELECT 'last_90_days', max(start_date) - 89, max(start_date) FROM eligible
    UNION ALL SELECT 'last_365_days', max(start_date) - 364, max(start_date) FROM eligible
)
SELECT timeframe, period_start, period_end, handle_norm,
    round(sum(usd), 2)::DOUBLE AS prize_money_usd, count(*) AS total_reports,
    rank() OVER (PARTITION BY timeframe ORDER BY round(sum(usd), 2) DESC) AS place
FROM eligible JOIN timeframes ON start_date BETWEEN period_start AND period_end
GROUP BY timeframe, period_start, period_end, handle_norm
