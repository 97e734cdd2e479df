SELECT *, row_number() OVER (PARTITION BY filter_id, facet ORDER BY value) AS position
FROM (
    SELECT filter_id, 'sponsor' AS facet, sponsor AS value FROM filter_tests WHERE passes_dates AND sponsor IS NOT NULL
    UNION SELECT filter_id, 'handle', handle_norm FROM filter_tests WHERE passes_dates AND passes_sponsor
    UNION SELECT filter_id, 'coin', coin FROM filter_tests WHERE passes_dates AND passes_sponsor AND passes_handle
)
