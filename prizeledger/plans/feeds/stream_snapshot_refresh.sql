WITH lines AS (
    SELECT contest, handle, sponsor, start_date, sum(usd) AS usd, count(*) AS total_reports
    FROM all_kept JOIN revised_contests ON contestid = contest
    WHERE all_kept.origin <> 'prior' AND year >= '2020'
    GROUP BY ALL
)
SELECT contest, handle, sponsor AS contest_sponsor, start_date, round(usd, 2)::DOUBLE AS prize_money_usd,
    total_reports, round(sum(usd) OVER (PARTITION BY handle), 2)::DOUBLE AS leaderboard_usd
FROM lines
