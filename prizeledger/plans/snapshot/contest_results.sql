SELECT row_number() OVER (ORDER BY first_row_no) AS id,
    * EXCLUDE (first_row_no) REPLACE (prize_money_usd::DOUBLE AS prize_money_usd)
FROM results
