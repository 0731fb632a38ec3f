SELECT record_id, feed_seq, recipient_state, manufacturer_id,
    payment_amount::DOUBLE AS total_amount_of_payment_usdollars, date_of_payment, dq_flags
FROM $parsed_rows
WHERE source = 'current' AND usable AND slice_state IN ('CA', 'NY')
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY feed_seq) = 1
