SELECT row_no, contest, handle, handle_norm, finding,
    native::DOUBLE AS award_native, coin AS award_coin, usd::DOUBLE AS award_usd,
    title AS contest_title, sponsor AS contest_sponsor, repo, contest_start
FROM joined
