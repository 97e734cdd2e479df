WITH handle_keys AS (SELECT unnest(handles) FROM saved_filters),
sponsor_keys AS (SELECT unnest(sponsors) FROM saved_filters),
date_keys AS (SELECT unnest([start_date, end_date]) FROM saved_filters),
contest_keys AS (SELECT contestid FROM listed WHERE start_date IN (FROM date_keys)),
awards AS (SELECT row_number() OVER (ORDER BY row_no) AS id, contest, handle, awardusd AS usd FROM kept),
lines AS (SELECT row_number() OVER (ORDER BY first_row_no) AS id, *, prize_money_usd::DOUBLE AS usd FROM results),
leaders AS (
    SELECT row_number() OVER (ORDER BY min(row_no)) AS id, handle, handle_norm, round(sum(usd), 2)::DOUBLE AS usd
    FROM eligible GROUP BY handle, handle_norm
)
SELECT 'findings.contest' AS lookup, * FROM awards WHERE contest IN (FROM contest_keys)
UNION ALL SELECT 'findings.handle', * FROM awards WHERE handle IN (FROM handle_keys)
UNION ALL SELECT 'findings.contest_handle', * FROM awards
    WHERE contest IN (FROM contest_keys) AND handle IN (FROM handle_keys)
UNION ALL SELECT 'contest_results.handle_norm', id, contest, handle, usd FROM lines
    WHERE handle_norm IN (FROM handle_keys)
UNION ALL SELECT 'contest_results.start_date', id, contest, handle, usd FROM lines WHERE start_date IN (FROM date_keys)
UNION ALL SELECT 'contest_results.contest_sponsor', id, contest, handle, usd FROM lines
    WHERE contest_sponsor IN (FROM sponsor_keys)
UNION ALL SELECT 'leaderboard_snapshots.handle_norm', id, NULL, handle, usd FROM leaders
    WHERE handle_norm IN (FROM handle_keys)
