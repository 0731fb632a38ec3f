SELECT check_name, key_value, product_number, count(*) AS row_count
FROM (
    SELECT 'final.payment record_id unique' AS check_name, record_id AS key_value, NULL::INT AS product_number
    FROM archive_payment QUALIFY count(*) OVER (PARTITION BY record_id) > 1
    UNION ALL SELECT 'final.payment amount valid', record_id, NULL
    FROM archive_payment WHERE (payment_amount >= 0) IS NOT TRUE
    UNION ALL SELECT 'final.no orphan manufacturer fk', manufacturer_id, NULL
    FROM archive_payment ANTI JOIN archive_manufacturer USING (manufacturer_id) WHERE manufacturer_id IS NOT NULL
    UNION ALL SELECT 'final.no orphan recipient fk', recipient_id, NULL
    FROM archive_payment ANTI JOIN archive_recipient USING (recipient_id) WHERE recipient_id IS NOT NULL
    UNION ALL SELECT 'final.product_number in range', record_id, product_number
    FROM archive_product WHERE product_number NOT IN (1, 2, 3, 4, 5)
    UNION ALL SELECT 'final.payment_product unique', record_id, product_number
    FROM archive_product QUALIFY count(*) OVER (PARTITION BY record_id, product_number) > 1
    UNION ALL SELECT 'final.no orphan payment fk', record_id, product_number
    FROM archive_product ANTI JOIN archive_payment USING (record_id)
)
GROUP BY ALL
