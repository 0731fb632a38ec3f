SELECT label AS manufacturer_name, payment_count, amount AS total_payment_amount, avg_amount AS avg_payment_amount
FROM $report_export
WHERE report = 'top_manufacturers'
