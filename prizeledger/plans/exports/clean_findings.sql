SELECT row_number() OVER (ORDER BY row_no) AS id,
    contest, handle, finding, risk, score, pie, split, slice, award, awardcoin, awardusd
FROM kept
