SELECT *, row_number() OVER (PARTITION BY filter_id, grain ORDER BY period DESC)::INTEGER AS position
FROM (
    SELECT filter_id, 'month' AS grain, month AS period FROM shown_passing
    UNION SELECT filter_id, 'year', year FROM shown_passing
)
