WITH totals AS (
    SELECT manufacturer_id, program_year, count(*) AS payment_count, sum(payment_amount) AS total,
        (rank() OVER (PARTITION BY program_year ORDER BY sum(payment_amount) DESC))::INT AS year_rank
    FROM $accepted_payments
    WHERE program_year IS NOT NULL
    GROUP BY manufacturer_id, program_year
)
SELECT t.manufacturer_id, t.program_year, t.payment_count, t.total::DOUBLE AS total_amount, t.year_rank,
    earlier.total::DOUBLE AS previous_amount, earlier.year_rank AS previous_rank,
    (t.total - earlier.total) / nullif(earlier.total, 0) AS growth
FROM totals t
LEFT JOIN totals earlier ON earlier.manufacturer_id = t.manufacturer_id AND earlier.program_year = t.program_year - 1
