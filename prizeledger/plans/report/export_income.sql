SELECT grain, period, handle_norm, sum(usd)::DOUBLE AS award_usd
FROM (SELECT unnest(['month', 'year']) AS grain, unnest([month, year]) AS period, handle_norm, usd FROM dated)
GROUP BY ALL
