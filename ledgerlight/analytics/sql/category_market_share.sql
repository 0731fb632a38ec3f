WITH spent AS (
    SELECT product_category, manufacturer_id, sum(payment_amount) AS amount,
        sum(sum(payment_amount)) OVER (PARTITION BY product_category) AS total
    FROM $feed_payments JOIN (SELECT DISTINCT record_id, product_category FROM $feed_products) USING (record_id)
    WHERE product_category IS NOT NULL
    GROUP BY product_category, manufacturer_id
)
SELECT product_category, total::DOUBLE AS total_amount, count(*) AS manufacturer_count,
    first(manufacturer_id ORDER BY amount DESC, manufacturer_id) AS leader_id, max(amount / total) AS leader_share,
    sum(pow(amount / total, 2)) AS concentration_index
FROM spent
WHERE total > 0
GROUP BY ALL
