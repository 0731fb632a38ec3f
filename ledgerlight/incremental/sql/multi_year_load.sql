SELECT source, record_id, program_year, manufacturer_id, recipient_id, payment_amount::DOUBLE AS payment_amount,
    payment_date, recipient_state, covered_recipient_npi, len(slots)::INT AS product_count
FROM $accepted_payments
