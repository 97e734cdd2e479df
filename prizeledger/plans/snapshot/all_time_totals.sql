SELECT row_number() OVER (ORDER BY sum(prize_money_usd) DESC, handle_norm) AS position,
    handle_norm, sum(prize_money_usd)::DOUBLE AS total_usd
FROM results
GROUP BY handle_norm
