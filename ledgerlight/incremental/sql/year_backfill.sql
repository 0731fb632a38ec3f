SELECT program_year, count(*) AS payment_count, count(DISTINCT recipient_id) AS recipient_count,
    sum(payment_amount)::DOUBLE AS total_amount
FROM (
    SELECT program_year, recipient_id, payment_amount
    FROM (SELECT DISTINCT * FROM archive_payment)
    WHERE program_year IS DISTINCT FROM 2024
    UNION ALL
    SELECT program_year, recipient_id, payment_amount
    FROM $accepted_payments
    WHERE source = 'prior' AND (program_year = 2024 OR recipient_state IN ('TX', 'NY'))
)
GROUP BY ALL
