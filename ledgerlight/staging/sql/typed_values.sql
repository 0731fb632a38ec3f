SELECT feed_seq, record_id, payment_amount::DOUBLE AS total_amount_of_payment_usdollars, number_of_payments,
    program_year, date_of_payment, payment_publication_date, usable
FROM $parsed_rows
WHERE source = 'current'
