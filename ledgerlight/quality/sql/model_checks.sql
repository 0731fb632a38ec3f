SELECT check_number, check_name, 'critical' AS severity, observed, observed = 0 AS passed
FROM (VALUES
    (8, 'final.payment count matches staging', (SELECT count(*) FROM $fact_rejects)),
    (9, 'final.payment record_id unique', (SELECT count(*) - count(DISTINCT record_id) FROM $feed_payments)),
    (10, 'final.payment amount valid',
        (SELECT count(*) FILTER ((payment_amount >= 0) IS NOT TRUE) FROM $feed_payments)),
    (11, 'final.no orphan manufacturer fk',
        (SELECT count(manufacturer_id) FROM $feed_payments ANTI JOIN $dim_manufacturer USING (manufacturer_id))),
    (12, 'final.no orphan recipient fk',
        (SELECT count(recipient_id) FROM $feed_payments ANTI JOIN $dim_recipient USING (recipient_id))),
    (13, 'final.product_number in range',
        (SELECT count(*) FILTER (product_number NOT IN (1, 2, 3, 4, 5)) FROM $feed_products)),
    (14, 'final.payment_product unique',
        (SELECT count(*) - count(DISTINCT (record_id, product_number)) FROM $feed_products))
) AS results (check_number, check_name, observed)
