SELECT label AS nature_of_payment, payment_count, amount AS total_payment_amount, avg_amount AS avg_payment_amount
FROM $report_export
WHERE report = 'payment_by_nature'
