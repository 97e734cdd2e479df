SELECT row_no, handle_norm, usd::DOUBLE AS award_usd, native::DOUBLE AS award_native, coin AS award_coin,
    (severity = 'high')::INTEGER AS is_high,
    (severity = 'medium')::INTEGER AS is_med,
    (severity = 'gas')::INTEGER AS is_gas
FROM kept
