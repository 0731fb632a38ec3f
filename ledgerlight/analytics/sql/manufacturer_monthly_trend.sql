WITH months AS (
    SELECT DISTINCT manufacturer_id, make_date(2025, unnest(range(1, 13)), 1) AS month_start
    FROM $feed_payments
    WHERE year(payment_date) = 2025
), totals AS (
    SELECT m.manufacturer_id, month_start, count(record_id) AS payment_count, coalesce(sum(payment_amount), 0) AS total
    FROM months m
    LEFT JOIN $feed_payments p
        ON p.manufacturer_id = m.manufacturer_id AND date_trunc('month', payment_date) = month_start
    GROUP BY ALL
)
SELECT manufacturer_id, month_start, payment_count, total::DOUBLE AS total_amount,
    (sum(total) OVER in_order)::DOUBLE AS year_to_date, (total - lag(total) OVER in_order)::DOUBLE AS amount_change
FROM totals
WINDOW in_order AS (PARTITION BY manufacturer_id ORDER BY month_start)
