WITH totals AS (
    SELECT recipient_id, primary_specialty, sum(payment_amount) AS total
    FROM $feed_payments JOIN $dim_recipient USING (recipient_id)
    GROUP BY ALL
), peers AS (
    SELECT primary_specialty, count(*) AS n, list(total ORDER BY total) AS ordered,
        ordered[(n + 3) // 4] AS q1, ordered[(n + 1) // 2] AS q2, ordered[(3 * n + 3) // 4] AS q3
    FROM totals
    GROUP BY primary_specialty
)
SELECT recipient_id, primary_specialty, total::DOUBLE AS total_amount, n AS peer_count, q1::DOUBLE AS lower_quartile,
    q2::DOUBLE AS median, q3::DOUBLE AS upper_quartile
FROM totals JOIN peers USING (primary_specialty)
WHERE total > q3 + 3 * (q3 - q1)
