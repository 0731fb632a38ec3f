SELECT grouping(recipient_state, nature_of_payment, quarter_start)::INT AS rolled_up, recipient_state,
    nature_of_payment, quarter_start, count(*) AS payment_count, count(DISTINCT recipient_id) AS recipient_count,
    sum(payment_amount)::DOUBLE AS total_amount
FROM (
    SELECT recipient_id, r.recipient_state, nature_of_payment, payment_amount,
        date_trunc('quarter', payment_date)::DATE AS quarter_start
    FROM $feed_payments LEFT JOIN $dim_recipient r USING (recipient_id)
)
GROUP BY CUBE (recipient_state, nature_of_payment, quarter_start)
HAVING count(*) > 0
