WITH received AS (
    SELECT manufacturer_id, recipient_id, sum(payment_amount) AS amount,
        ntile(100) OVER (PARTITION BY manufacturer_id ORDER BY sum(payment_amount) DESC) AS bucket
    FROM $feed_payments
    WHERE recipient_id IS NOT NULL
    GROUP BY manufacturer_id, recipient_id
), gaps AS (
    SELECT manufacturer_id, sum(greatest(a.amount - b.amount, 0)) AS gap
    FROM received a JOIN received b USING (manufacturer_id)
    GROUP BY ALL
)
SELECT manufacturer_id, count(*) AS recipient_count, sum(amount)::DOUBLE AS total_amount,
    sum(amount) FILTER (bucket = 1) / nullif(sum(amount), 0) AS top_1pct_share,
    min(gap) / nullif(count(*) * sum(amount), 0) AS gini
FROM received JOIN gaps USING (manufacturer_id)
GROUP BY ALL
