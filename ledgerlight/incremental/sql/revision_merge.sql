SELECT record_id, CASE WHEN source = 'current' THEN 'kept' WHEN in_feed THEN 'updated' ELSE 'inserted' END AS action,
    revision_seq, manufacturer_id, payment_amount::DOUBLE AS total_amount_of_payment_usdollars, date_of_payment,
    nature_of_payment, dispute_status, payment_publication_date, dq_flags
FROM $merged_rows
