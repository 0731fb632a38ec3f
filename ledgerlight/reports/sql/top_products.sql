SELECT label AS product_name, product_type, payment_count, amount AS total_associated_amount
FROM $report_export
WHERE report = 'top_products'
