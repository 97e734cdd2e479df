SELECT filter_id, row_no, contest, handle_norm, coin AS award_coin, usd::DOUBLE AS award_usd FROM passing
