WITH figures AS (
    SELECT handle_norm, sum(usd) AS payout,
        CASE
            WHEN abs(payout) >= 1000000000 THEN round(abs(payout) * 0.000000001, 2) || 'b'
            WHEN abs(payout) >= 1000000 THEN round(abs(payout) * 0.000001, 2) || 'm'
            WHEN abs(payout) >= 1000 THEN round(abs(payout) * 0.001, 2) || 'k'
            ELSE round(abs(payout), 2)::VARCHAR
        END AS figure
    FROM kept GROUP BY handle_norm
)
SELECT handle_norm, payout::DOUBLE AS payout_usd,
    CASE WHEN payout < 0 THEN '$-' ELSE '$' END || figure AS dashboard_label,
    CASE WHEN payout < 0 THEN '-$' ELSE '$' END || figure AS report_label
FROM figures
