WITH paid AS (
    SELECT *, sum(payment_amount) OVER (PARTITION BY recipient_id, manufacturer_id) AS from_payer FROM $feed_payments
)
SELECT recipient_id, r.recipient_name, r.recipient_state, count(*) AS payment_count,
    count(DISTINCT manufacturer_id) AS manufacturer_count, sum(payment_amount)::DOUBLE AS total_amount,
    min(payment_date) AS first_date, max(payment_date) AS last_date,
    first(manufacturer_id ORDER BY from_payer DESC, manufacturer_id) AS top_manufacturer_id,
    max(from_payer) / nullif(sum(payment_amount), 0) AS top_share,
    rank() OVER (PARTITION BY r.recipient_state ORDER BY sum(payment_amount) DESC) AS state_rank
FROM paid JOIN $dim_recipient r USING (recipient_id)
GROUP BY recipient_id, r.recipient_name, r.recipient_state
