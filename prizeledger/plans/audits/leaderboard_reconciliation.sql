WITH by_spelling AS (SELECT handle_norm, handle, round(sum(usd), 2) AS once FROM eligible GROUP BY ALL),
by_contest AS (SELECT handle, sum(prize_money_usd) AS summed FROM results GROUP BY handle)
SELECT handle_norm, list(handle ORDER BY handle) AS spellings,
    sum(once)::DOUBLE AS leaderboard_usd, sum(summed)::DOUBLE AS results_usd,
    sum(summed - once)::DOUBLE AS difference_usd
FROM by_spelling JOIN by_contest USING (handle)
GROUP BY handle_norm
HAVING count(*) > 1 OR sum(summed - once) <> 0
