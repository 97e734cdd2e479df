SELECT handle_norm, first_month, last_month, span_months, active_months,
    total_payout_usd::DOUBLE AS total_payout_usd, span_bucket, payout_bucket
FROM careers
