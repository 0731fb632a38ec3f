SELECT payment_count AS payments_in_top_1pct, amount AS top_1pct_amount, percent_of_total AS percent_of_total_amount
FROM $report_export
WHERE report = 'payment_concentration'
