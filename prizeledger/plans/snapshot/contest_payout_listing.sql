SELECT row_number() OVER (ORDER BY start_date DESC, results.prize_money_usd DESC, contest, handle) AS position,
    contest, contest_sponsor, handle, prize_money_usd::DOUBLE AS prize_money_usd
FROM results
