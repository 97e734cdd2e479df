SELECT id, contest, handle, finding, risk, score, pie, split, slice, award, awardcoin, awardusd, title, sponsor
FROM (SELECT row_number() OVER (ORDER BY row_no) AS id, * FROM kept) AS numbered
LEFT JOIN listed ON contestid = contest
WHERE handle = 'quorvex_bot'
ORDER BY id
LIMIT 50
