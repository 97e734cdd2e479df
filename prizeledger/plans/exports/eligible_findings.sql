SELECT row_no, contest, handle, finding, risk, score, pie, split, slice, award, awardcoin, awardusd
FROM eligible
