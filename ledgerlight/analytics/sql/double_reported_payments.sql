SELECT min(record_id) AS first_record_id, manufacturer_id, recipient_id, payment_date,
    p.payment_amount::DOUBLE AS payment_amount, nature_of_payment, count(*) AS record_count,
    (sum(p.payment_amount) - min(p.payment_amount))::DOUBLE AS excess_amount
FROM $feed_payments p
WHERE recipient_id IS NOT NULL AND payment_date IS NOT NULL AND p.payment_amount > 0
GROUP BY ALL
HAVING count(*) > 1
