SELECT row_number() OVER (ORDER BY sum(usd) DESC, handle_norm)::INTEGER AS position,
    handle_norm, month, sum(usd)::DOUBLE AS award_usd
FROM dated
WHERE month = (SELECT max(month) FROM dated)
GROUP BY handle_norm, month
QUALIFY position <= 15
