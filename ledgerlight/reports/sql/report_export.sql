SELECT * EXCLUDE (state) FROM $scoped_reports WHERE state = ''
UNION ALL BY NAME
SELECT 'payment_concentration' AS report, 1 AS position, count(*) AS payment_count
FROM $feed_payments
HAVING count(*) = 0
