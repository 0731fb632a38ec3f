SELECT (row_number() OVER (ORDER BY r.position DESC))::INT AS position, left(label, 45) AS label,
    amount AS total_payment_amount
FROM $report_export r
WHERE report = 'top_specialties'
