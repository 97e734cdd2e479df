SELECT handle, handle_norm, round(sum(usd), 2)::DOUBLE AS prize_money_usd, count(*) AS total_reports,
    count(*) FILTER (severity = 'high') AS high_all,
    count(*) FILTER (severity = 'medium') AS med_all,
    count(*) FILTER (severity = 'gas') AS gas_all
FROM eligible
GROUP BY handle, handle_norm
