-- The cleaning rules and the sets of rows that the statements beside the queries share. DuckDB dialect.
WITH RECURSIVE
raw_contests AS (
    SELECT 'current' AS origin, * FROM contests
    UNION ALL BY NAME SELECT 'prior' AS origin, * FROM prior_contests
    UNION ALL BY NAME (
        SELECT 'feed' AS origin, * FROM contest_feed
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
    )
),
raw_findings AS (
    SELECT 'current' AS origin, * FROM findings
    UNION ALL BY NAME SELECT 'prior' AS origin, * FROM prior_findings
    UNION ALL BY NAME (
        SELECT 'feed' AS origin, * FROM finding_feed
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
    )
),
trimmed_contests AS (
    SELECT origin, message_id, published_at,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (origin, message_id, published_at, received_at)),
            '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
        ), '')
    FROM raw_contests
),
trimmed_findings AS (
    SELECT origin, row_no, message_id, published_at, received_at,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (origin, row_no, message_id, published_at, received_at)),
            '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
        ), '')
    FROM raw_findings
),
times AS (
    SELECT text,
        regexp_extract(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?') AS iso,
        CASE
            WHEN iso[1:4] = '0000' OR iso[12:13] = '24' THEN NULL
            WHEN iso <> '' THEN try_cast(iso || CASE WHEN length(iso) = 16 THEN ':00' ELSE '' END AS TIMESTAMP)
            WHEN regexp_full_match(text, '[A-Za-z]+ \d\d?, \d{4}|\d\d?/\d\d?/\d{4}') THEN coalesce(
                try_strptime(text, '%b %d, %Y'), try_strptime(text, '%B %d, %Y'),
                try_strptime(text, '%m/%d/%Y'), try_strptime(text, '%d/%m/%Y')
            )
        END AS parsed
    FROM (SELECT start_time AS text FROM trimmed_contests UNION SELECT end_time FROM trimmed_contests)
),
numbers AS (
    SELECT text, numeral::DOUBLE AS number, try_cast(numeral AS DECIMAL(28, 10)) AS money
    FROM (
        SELECT DISTINCT text,
            nullif(regexp_extract(replace(text, ',', ''), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS numeral
        FROM (SELECT unnest([score, pie, split, slice, award, awardusd]) AS text FROM trimmed_findings)
    )
    WHERE try_cast(numeral AS DECIMAL(28, 10)) IS NOT NULL
),
all_listed AS (
    SELECT c.* REPLACE (coalesce(hide, '') AS hide),
        starts.parsed AS contest_start,
        starts.parsed::DATE AS start_date,
        ends.parsed::DATE AS end_date,
        strftime(starts.parsed, '%Y') AS year,
        strftime(starts.parsed, '%Y-%m') AS month,
        strftime(starts.parsed, '%G-W%V') AS week,
        date_trunc('month', starts.parsed)::DATE AS month_start,
        try_cast(replace(regexp_extract(amount, '\$(\d[\d,]*(\.\d+)?)', 1), ',', '') AS DECIMAL(28, 10)) AS pool,
        coalesce(
            nullif(regexp_extract(repo, '(?i)git\.example\.org/audit-org/([^/#?]+)', 1), ''),
            nullif(string_split(rtrim(repo, '/'), '/')[-1], '')
        ) AS slug
    FROM trimmed_contests AS c
    LEFT JOIN times AS starts ON starts.text = c.start_time
    LEFT JOIN times AS ends ON ends.text = c.end_time
    WHERE contestid IS NOT NULL
),
all_typed AS (
    SELECT f.* REPLACE (
            scores.number AS score, pies.number AS pie, splits.number AS split, slices.number AS slice,
            natives.money::DOUBLE AS award, dollars.money::DOUBLE AS awardusd
        ),
        lower(handle) AS handle_norm,
        coalesce(natives.money, 0) AS native,
        coalesce(dollars.money, 0) AS usd,
        coalesce(awardcoin, 'USD') AS coin,
        CASE upper(finding)[1:2]
            WHEN 'H-' THEN 'high' WHEN 'M-' THEN 'medium' WHEN 'L-' THEN 'medium' WHEN 'G-' THEN 'gas' ELSE 'other'
        END AS severity
    FROM trimmed_findings AS f
    LEFT JOIN numbers AS scores ON scores.text = f.score
    LEFT JOIN numbers AS pies ON pies.text = f.pie
    LEFT JOIN numbers AS splits ON splits.text = f.split
    LEFT JOIN numbers AS slices ON slices.text = f.slice
    LEFT JOIN numbers AS natives ON natives.text = f.award
    LEFT JOIN numbers AS dollars ON dollars.text = f.awardusd
),
all_kept AS (SELECT * FROM all_typed WHERE contest IS NOT NULL AND handle IS NOT NULL),
all_joined AS (
    SELECT f.*, c.* EXCLUDE (origin, message_id, published_at)
    FROM all_kept AS f JOIN all_listed AS c ON c.origin = f.origin AND c.contestid = f.contest
),
listed AS (SELECT * FROM all_listed WHERE origin = 'current'),
kept AS (SELECT * FROM all_kept WHERE origin = 'current'),
joined AS (SELECT * FROM all_joined WHERE origin = 'current'),
dated AS (SELECT * FROM joined WHERE contest_start IS NOT NULL),
eligible AS (SELECT * FROM dated WHERE year >= '2020'),
shown AS (SELECT * FROM dated WHERE title IS NOT NULL AND sponsor IS NOT NULL AND repo IS NOT NULL),
all_results AS (
    SELECT origin, contest, slug AS contest_report_repo, sponsor AS contest_sponsor, title AS contest_desc,
        start_date, end_date, pool::DOUBLE AS prize_pool_usd, handle, handle_norm,
        round(sum(usd), 2) AS prize_money_usd, count(*) AS total_reports,
        count(*) FILTER (severity = 'high') AS high_all, 0::BIGINT AS high_solo,
        count(*) FILTER (severity = 'medium') AS med_all, 0::BIGINT AS med_solo,
        count(*) FILTER (severity = 'gas') AS gas_all, min(row_no) AS first_row_no
    FROM all_joined WHERE year >= '2020' GROUP BY ALL
),
results AS (SELECT * EXCLUDE (origin) FROM all_results WHERE origin = 'current'),
filter_tests AS (
    SELECT f.filter_id, f.top_n, j.*,
        f.start_date IS NULL OR f.end_date IS NULL
            OR contest_start BETWEEN f.start_date::TIMESTAMP AND f.end_date::TIMESTAMP AS passes_dates,
        coalesce(len(sponsors), 0) = 0 OR list_contains(sponsors, sponsor) AS passes_sponsor,
        coalesce(len(handles), 0) = 0 OR list_contains(handles, handle_norm) AS passes_handle,
        coalesce(len(coins), 0) = 0 OR list_contains(coins, coin) AS passes_coin
    FROM saved_filters AS f, joined AS j
),
passing AS (SELECT * FROM filter_tests WHERE passes_dates AND passes_sponsor AND passes_handle AND passes_coin),
shown_passing AS (SELECT * FROM passing SEMI JOIN shown USING (row_no)),
careers AS (
    SELECT handle_norm,
        first(handle ORDER BY contest, handle) AS handle,
        min(contest_start) AS first_contest, max(contest_start) AS last_contest,
        min(month) AS first_month, max(month) AS last_month,
        (date_diff('month', min(month_start), max(month_start)) + 1)::INTEGER AS span_months,
        count(DISTINCT month)::INTEGER AS active_months,
        sum(usd) AS total_payout_usd,
        CASE
            WHEN span_months <= 3 THEN '1-3m' WHEN span_months <= 6 THEN '4-6m' WHEN span_months <= 12 THEN '7-12m'
            WHEN span_months <= 24 THEN '13-24m' WHEN span_months <= 48 THEN '25-48m' ELSE '49m+'
        END AS span_bucket,
        CASE
            WHEN sum(usd) < -1 THEN NULL WHEN sum(usd) <= 5000 THEN '<5k' WHEN sum(usd) <= 20000 THEN '5k-20k'
            WHEN sum(usd) <= 100000 THEN '20k-100k' WHEN sum(usd) <= 500000 THEN '100k-500k' ELSE '500k+'
        END AS payout_bucket
    FROM shown GROUP BY handle_norm
),
finds AS (
    SELECT *, count(*) OVER (PARTITION BY handle_norm) AS issues
    FROM (SELECT DISTINCT contest, upper(finding) AS issue, handle_norm FROM kept WHERE finding IS NOT NULL)
),
co_finders AS (
    SELECT a.handle_norm AS handle_a, b.handle_norm AS handle_b,
        count(*) AS shared_issues, count(DISTINCT contest) AS shared_contests,
        a.issues AS issues_a, b.issues AS issues_b
    FROM finds AS a JOIN finds AS b USING (contest, issue)
    WHERE a.handle_norm < b.handle_norm GROUP BY ALL
),
revised_contests AS (
    SELECT * FROM all_listed WHERE origin <> 'prior'
    QUALIFY row_number() OVER (
        PARTITION BY contestid ORDER BY published_at DESC NULLS LAST, message_id DESC NULLS LAST
    ) = 1
),
feed_awards AS (SELECT * FROM all_kept WHERE origin = 'feed')
