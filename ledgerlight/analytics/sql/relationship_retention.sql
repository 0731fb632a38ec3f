WITH active AS (
    SELECT first_year, program_year, count(DISTINCT (manufacturer_id, recipient_id)) AS relationships,
        sum(payment_amount)::DOUBLE AS total_amount
    FROM (SELECT *, min(program_year) OVER (PARTITION BY manufacturer_id, recipient_id) AS first_year
          FROM $accepted_payments WHERE recipient_id IS NOT NULL AND program_year IS NOT NULL)
    GROUP BY ALL
)
SELECT *, relationships / max(relationships) OVER (PARTITION BY first_year) AS retention FROM active
