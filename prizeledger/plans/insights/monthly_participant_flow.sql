WITH calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS this FROM dated
),
states AS (
    SELECT this, list_contains(months, this) AS is_active, list_min(months) = this AS is_new,
        list_contains(months, (this - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM calendar
    JOIN (SELECT list(DISTINCT month_start) AS months FROM dated GROUP BY handle_norm) ON list_min(months) <= this
)
SELECT strftime(this, '%Y-%m') AS month,
    count(*) FILTER (is_active) AS active_handles,
    count(*) FILTER (is_new) AS new_handles,
    count(*) FILTER (is_active AND was_active) AS retained_handles,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_handles,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_handles
FROM states
GROUP BY this
