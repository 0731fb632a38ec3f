WITH kept AS (SELECT DISTINCT * FROM archive_payment WHERE payment_amount >= 0),
before_repair AS (
    SELECT 'manufacturer' AS table_name, [manufacturer_id] AS key FROM archive_manufacturer
    UNION ALL SELECT 'recipient', [recipient_id] FROM archive_recipient
    UNION ALL SELECT 'payment', [record_id] FROM archive_payment
    UNION ALL SELECT 'payment_product', [record_id, product_number::VARCHAR] FROM archive_product
),
after_repair AS (
    SELECT * FROM before_repair WHERE table_name IN ('manufacturer', 'recipient')
    UNION SELECT 'manufacturer', [coalesce(manufacturer_id, 'MISSING-MANUFACTURER')] FROM kept
    UNION SELECT 'recipient', [recipient_id] FROM kept WHERE recipient_id IS NOT NULL
    UNION SELECT 'payment', [record_id] FROM kept
    UNION SELECT 'payment_product', [record_id, product_number::VARCHAR]
    FROM archive_product JOIN kept USING (record_id) WHERE product_number BETWEEN 1 AND 5
)
SELECT table_name, count(b.key) AS rows_before, count(b.key) - count(DISTINCT b.key) AS repeats_removed,
    count(DISTINCT b.key) FILTER (a.key IS NULL) AS keys_dropped, count(*) FILTER (b.key IS NULL) AS keys_added,
    count(DISTINCT a.key) AS rows_after
FROM before_repair b FULL JOIN after_repair a USING (table_name, key)
GROUP BY table_name
