WITH incomes AS (SELECT year, greatest(sum(usd), 0) AS income FROM dated GROUP BY year, handle_norm),
gaps AS (
    SELECT year, sum(abs(a.income - b.income)) AS differences
    FROM incomes AS a JOIN incomes AS b USING (year) GROUP BY year
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY income) AS i, count(*) OVER (PARTITION BY year) AS n
    FROM incomes
)
SELECT year, n AS handles,
    differences::DOUBLE / (2 * n * nullif(sum(income), 0)::DOUBLE) AS gini,
    (max(income) FILTER (i = ceil(n / 2)))::DOUBLE AS median_usd,
    (max(income) FILTER (i = ceil(9 * n / 10)))::DOUBLE AS p90_usd,
    100 * (sum(income) FILTER (i > n - ceil(n / 100)))::DOUBLE / nullif(sum(income), 0)::DOUBLE AS top_percent_share
FROM ranked JOIN gaps USING (year)
GROUP BY year, n, differences
