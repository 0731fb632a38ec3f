WITH guests AS (
    SELECT manufacturer_id, payment_date, left(recipient_zip_code, 5) AS zip_code, nature_of_payment, recipient_id,
        (sum(payment_amount) * 100)::HUGEINT AS cents
    FROM $feed_payments
    WHERE recipient_id IS NOT NULL AND payment_date IS NOT NULL AND recipient_zip_code IS NOT NULL
    GROUP BY ALL
)
SELECT manufacturer_id, payment_date, zip_code, nature_of_payment, count(*) AS attendees,
    sum(cents) / 100 AS total_amount, (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS cost_per_head,
    max(cents) / 100 AS largest_per_head
FROM guests
GROUP BY ALL
HAVING count(*) >= 3
