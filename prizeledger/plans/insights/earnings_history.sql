SELECT handle_norm, contest, start_date, sum(usd)::DOUBLE AS contest_usd,
    sum(sum(usd)) OVER (career RANGE UNBOUNDED PRECEDING)::DOUBLE AS career_usd,
    sum(sum(usd)) OVER (career RANGE INTERVAL 364 DAYS PRECEDING)::DOUBLE AS trailing_usd,
    (start_date - max(start_date) OVER (career RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))::INTEGER
        AS days_since_previous
FROM dated
GROUP BY handle_norm, contest, start_date
WINDOW career AS (PARTITION BY handle_norm ORDER BY start_date)
