SELECT record_id, payment_amount::DOUBLE AS payment_amount,
    (ntile(100) OVER (ORDER BY payment_amount DESC, record_id))::INT AS payment_percentile
FROM $feed_payments
