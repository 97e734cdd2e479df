WITH alike AS (
    SELECT id, lower(regexp_replace(regexp_replace(id, '^0+(\d)', '\1'), '\.0+$', '')) AS likeness
    FROM (SELECT contest AS id FROM kept UNION SELECT contestid FROM listed)
)
SELECT contest, round(sum(usd), 2)::DOUBLE AS payout_usd,
    count(*) AS findings_count, count(DISTINCT handle_norm) AS unique_handles,
    (
        SELECT CASE WHEN count(*) = 1 THEN min(contestid) END
        FROM alike AS orphan JOIN alike AS other USING (likeness) JOIN listed ON contestid = other.id
        WHERE orphan.id = contest
    ) AS suggested_contestid
FROM kept ANTI JOIN listed ON contestid = contest
GROUP BY contest
