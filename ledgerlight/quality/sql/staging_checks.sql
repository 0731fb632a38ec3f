SELECT check_number, check_name, severity, observed, observed = 0 OR severity = 'info' AS passed
FROM (VALUES
    (1, 'staging.record_id not null', 'critical', (SELECT count(*) - count(record_id) FROM $staged_feed)),
    (2, 'staging.record_id unique', 'critical', (SELECT count(*) - count(DISTINCT record_id) FROM $staged_feed)),
    (3, 'staging.amount present and non-negative', 'critical',
        (SELECT count(*) FILTER ((payment_amount >= 0) IS NOT TRUE) FROM $staged_feed)),
    (4, 'staging.state in selected', 'critical',
        (SELECT count(*) FILTER ((recipient_state IN ('TX', 'NY')) IS NOT TRUE) FROM $staged_feed)),
    (5, 'staging.manufacturer id present', 'warning', (SELECT count(*) - count(manufacturer_id) FROM $staged_feed)),
    (6, 'staging.recipient key buildable', 'warning', (SELECT count(*) - count(recipient_id) FROM $staged_feed)),
    (7, 'staging.flagged rows', 'info', (SELECT count(dq_flags) FROM $staged_feed))
) AS results (check_number, check_name, severity, observed)
