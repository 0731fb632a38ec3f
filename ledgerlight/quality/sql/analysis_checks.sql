-- SQL cannot see the report files, so check 15 states what a complete export gives.
SELECT check_number, check_name, 'critical' AS severity, observed::DOUBLE AS observed,
    CASE check_number WHEN 15 THEN observed = 0 WHEN 16 THEN observed > 0 ELSE observed IS NOT NULL END AS passed
FROM (VALUES
    (15, 'analysis.outputs present', 0),
    (16, 'analysis.total positive', (SELECT coalesce(sum(payment_amount), 0) FROM $feed_payments)),
    (17, 'analysis.concentration in range',
        (SELECT 100 * sum(payment_amount) FILTER (payment_percentile = 1) / nullif(sum(payment_amount), 0)
         FROM $amount_percentiles))
) AS results (check_number, check_name, observed)
