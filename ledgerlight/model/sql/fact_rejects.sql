SELECT record_id, payment_amount::DOUBLE AS payment_amount, number_of_payments, program_year,
    payment_amount < 0 AS bad_amount, (number_of_payments < 0) IS TRUE AS bad_count,
    (program_year NOT BETWEEN 2013 AND 2030) IS TRUE AS bad_year
FROM $staged_feed
WHERE NOT accepted
