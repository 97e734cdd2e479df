WITH lines (section, position, label, payout, findings_count) AS (
    SELECT 'yearly_trend', row_number() OVER (ORDER BY year), year, round(sum(usd), 2), count(*)
    FROM dated GROUP BY year
    UNION ALL
    SELECT 'monthly_trend', row_number() OVER (ORDER BY month DESC), month, round(sum(usd), 2), count(*)
    FROM dated GROUP BY month
    UNION ALL
    SELECT 'top_handles_all_time', row_number() OVER (ORDER BY round(sum(usd), 2) DESC, handle_norm) AS n,
        handle_norm, round(sum(usd), 2), count(*)
    FROM kept GROUP BY handle_norm QUALIFY n <= 25
    UNION ALL
    SELECT 'top_sponsors', row_number() OVER (ORDER BY round(sum(usd), 2) DESC, name) AS n,
        name, round(sum(usd), 2), count(*)
    FROM (SELECT coalesce(sponsor, 'Unknown') AS name, usd FROM joined) GROUP BY name QUALIFY n <= 20
    UNION ALL
    SELECT 'top_earner_spans', row_number() OVER (ORDER BY sum(usd) DESC, handle_norm) AS n,
        handle_norm, round(sum(usd), 2), NULL
    FROM dated GROUP BY handle_norm QUALIFY n <= 25
)
SELECT section, position::INTEGER AS position, label, payout::DOUBLE AS payout_usd,
    CASE WHEN payout < 0 THEN '-$' ELSE '$' END || CASE
        WHEN abs(payout) >= 1000000000 THEN round(abs(payout) * 0.000000001, 2) || 'b'
        WHEN abs(payout) >= 1000000 THEN round(abs(payout) * 0.000001, 2) || 'm'
        WHEN abs(payout) >= 1000 THEN round(abs(payout) * 0.001, 2) || 'k'
        ELSE abs(payout)::VARCHAR
    END AS payout_label,
    findings_count
FROM lines
