-- The five reports for the whole feed, where state is '', and for each state.
WITH scoped AS (
    SELECT * FROM (
        SELECT record_id, manufacturer_id, recipient_id, nature_of_payment, payment_amount, unnest(['', state]) AS state
        FROM $feed_payments
    )
    WHERE state IS NOT NULL
), entries AS (
    SELECT state, 'top_manufacturers' AS report, manufacturer_name AS label, NULL AS product_type, record_id,
        payment_amount
    FROM scoped JOIN $dim_manufacturer USING (manufacturer_id)
    UNION ALL SELECT state, 'payment_by_nature', nature_of_payment, NULL, record_id, payment_amount
    FROM scoped
    UNION ALL SELECT state, 'payment_concentration', NULL, NULL, record_id, payment_amount
    FROM scoped QUALIFY ntile(100) OVER (PARTITION BY state ORDER BY payment_amount DESC) = 1
    UNION ALL SELECT state, 'top_products', product_name, product_type, record_id, payment_amount
    FROM scoped JOIN $feed_products USING (record_id) WHERE product_name IS NOT NULL
    UNION ALL SELECT state, 'top_specialties', primary_specialty, NULL, record_id, payment_amount
    FROM scoped JOIN $dim_recipient USING (recipient_id) WHERE primary_specialty IS NOT NULL
), totals AS (
    SELECT state, report, label, product_type, count(DISTINCT record_id) AS payment_count,
        (sum(payment_amount) * 100)::HUGEINT AS cents
    FROM entries
    GROUP BY ALL
)
SELECT state, report,
    (row_number() OVER (PARTITION BY state, report ORDER BY cents DESC, label, product_type))::INT AS position,
    label, product_type, payment_count, cents / 100 AS amount,
    CASE WHEN report IN ('top_manufacturers', 'payment_by_nature')
        THEN (2 * cents + payment_count) // (2 * payment_count) / 100 END AS avg_amount,
    CASE WHEN report = 'payment_concentration'
        THEN (20000 * cents + all_cents) // nullif(2 * all_cents, 0) / 100 END AS percent_of_total
FROM totals
JOIN (SELECT state, (sum(payment_amount) * 100)::HUGEINT AS all_cents FROM scoped GROUP BY ALL) USING (state)
QUALIFY position <= if(report = 'payment_by_nature', 15, 10)
