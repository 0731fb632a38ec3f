SELECT label AS primary_specialty, payment_count, amount AS total_payment_amount
FROM $report_export
WHERE report = 'top_specialties'
