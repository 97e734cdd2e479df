SELECT row_number() OVER (ORDER BY min(row_no)) AS id, handle, handle_norm,
    'all_time_official' AS timeframe, NULL::DATE AS period_start, NULL::DATE AS period_end,
    round(sum(usd), 2)::DOUBLE AS prize_money_usd, count(*) AS total_reports,
    count(*) FILTER (severity = 'high') AS high_all, 0::BIGINT AS high_solo,
    count(*) FILTER (severity = 'medium') AS med_all, 0::BIGINT AS med_solo,
    count(*) FILTER (severity = 'gas') AS gas_all
FROM eligible
GROUP BY handle, handle_norm
