WITH starts AS (
    SELECT manufacturer_id, recipient_id, payment_date
    FROM $feed_payments
    QUALIFY coalesce(payment_date
        - lag(payment_date) OVER (PARTITION BY manufacturer_id, recipient_id ORDER BY payment_date) > 3, true)
)
SELECT manufacturer_id, recipient_id, starts.payment_date AS start_date, max(p.payment_date) AS end_date,
    count(*) AS payment_count, count(DISTINCT nature_of_payment) AS nature_count,
    sum(payment_amount)::DOUBLE AS total_amount, max(payment_amount)::DOUBLE AS largest_amount
FROM $feed_payments p ASOF JOIN starts USING (manufacturer_id, recipient_id, payment_date)
GROUP BY ALL
