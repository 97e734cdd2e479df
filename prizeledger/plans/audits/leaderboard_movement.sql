WITH lines AS (
    SELECT origin, handle, round(sum(usd), 2)::DOUBLE AS prize,
        rank() OVER (PARTITION BY origin ORDER BY round(sum(usd), 2) DESC) AS place
    FROM all_joined WHERE year >= '2020' GROUP BY origin, handle
)
SELECT handle, o.prize AS old_usd, n.prize AS new_usd, o.place AS old_rank, n.place AS new_rank,
    o.place - n.place AS places_gained
FROM (SELECT * FROM lines WHERE origin = 'prior') AS o
FULL JOIN (SELECT * FROM lines WHERE origin = 'current') AS n USING (handle)
