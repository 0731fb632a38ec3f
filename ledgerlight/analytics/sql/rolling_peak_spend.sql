SELECT recipient_id, payment_date AS window_end, peak::DOUBLE AS peak_amount, payment_count, manufacturer_count,
    peak / nullif(overall, 0) AS share_of_total
FROM (
    SELECT recipient_id, payment_date, sum(payment_amount) OVER month_before AS peak,
        count(*) OVER month_before AS payment_count,
        count(DISTINCT manufacturer_id) OVER month_before AS manufacturer_count,
        sum(payment_amount) OVER (PARTITION BY recipient_id) AS overall
    FROM $feed_payments
    WHERE recipient_id IS NOT NULL AND payment_date IS NOT NULL
    WINDOW month_before AS (PARTITION BY recipient_id ORDER BY payment_date RANGE INTERVAL 29 DAYS PRECEDING)
)
QUALIFY row_number() OVER (PARTITION BY recipient_id ORDER BY peak DESC, payment_date) = 1
