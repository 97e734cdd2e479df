WITH standings AS (
    SELECT months.month, handle, round(sum(usd), 2) AS cents, count(*) AS total_reports
    FROM (SELECT DISTINCT month FROM eligible) AS months JOIN eligible ON eligible.month <= months.month
    GROUP BY ALL
), placed AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY cents DESC) AS place FROM standings
)
SELECT month, handle, cents::DOUBLE AS prize_money_usd, total_reports, place,
    min(place) OVER (PARTITION BY handle ORDER BY month) AS best_place
FROM placed
