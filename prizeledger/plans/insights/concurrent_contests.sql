WITH runs AS (SELECT contestid, start_date, end_date FROM listed WHERE end_date >= start_date),
days AS (SELECT contestid, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM runs),
peaks AS (
    SELECT contestid, max(running) - 1 AS peak_rivals
    FROM (SELECT contestid, count(*) OVER (PARTITION BY day) AS running FROM days) GROUP BY contestid
)
SELECT contestid, start_date, end_date,
    (SELECT count(*) - 1 FROM runs AS other
        WHERE other.start_date <= this.end_date AND other.end_date >= this.start_date) AS rivals,
    peak_rivals,
    (SELECT count(DISTINCT handle_norm) FROM kept WHERE contest = this.contestid) AS unique_handles
FROM runs AS this JOIN peaks USING (contestid)
