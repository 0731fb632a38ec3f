SELECT recipient_state, outcome, count(*) AS row_count, sum(payment_amount)::DOUBLE AS total_amount
FROM (
    SELECT recipient_state, payment_amount, CASE
        WHEN record_id IS NULL THEN 'no_record_id'
        WHEN payment_amount IS NULL THEN 'no_amount'
        WHEN feed_seq > min(feed_seq) OVER (PARTITION BY record_id, usable) THEN 'repeat'
        WHEN accepted THEN 'loaded'
        ELSE 'rejected'
    END AS outcome
    FROM $parsed_rows
    WHERE source = 'current'
)
GROUP BY ALL
