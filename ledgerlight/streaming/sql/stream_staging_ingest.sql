SELECT record_id, feed_seq, recipient_state, manufacturer_id, total_amount_of_payment_usdollars, date_of_payment,
    dq_flags
FROM $staging_load
