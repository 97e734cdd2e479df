WITH cells AS (
    SELECT origin, contestid, column_name, value
    FROM all_listed UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (title, sponsor, details, start_time, end_time, amount, repo, findingsrepo, hide, league)
    )
)
SELECT contestid, 'update' AS action, column_name, o.value AS old_value, n.value AS new_value
FROM cells AS o JOIN cells AS n USING (contestid, column_name)
WHERE o.origin = 'prior' AND n.origin = 'current' AND o.value IS DISTINCT FROM n.value
UNION ALL
SELECT contestid, CASE min(origin) WHEN 'current' THEN 'insert' ELSE 'delete' END, NULL, NULL, NULL
FROM all_listed WHERE origin <> 'feed' GROUP BY contestid HAVING count(*) = 1
