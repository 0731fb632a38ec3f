WITH staged AS (
    SELECT * FROM $parsed_rows
    WHERE source = 'revision' AND usable
    QUALIFY row_number() OVER (PARTITION BY delivery_id, record_id ORDER BY revision_seq) = 1
), results AS (
    SELECT delivery_id, count(record_id) AS staged_rows, unnest([1, 2, 3, 5, 6, 7]) AS check_number,
        unnest([0, 0, count(*) FILTER (payment_amount < 0), count(record_id) - count(manufacturer_id),
            count(record_id) - count(recipient_id), count(dq_flags)]) AS observed
    FROM (SELECT DISTINCT delivery_id FROM payment_revisions) LEFT JOIN staged USING (delivery_id)
    GROUP BY delivery_id
)
SELECT delivery_id, check_number, observed, observed = 0 OR check_number = 7 AS passed, staged_rows,
    observed / nullif(staged_rows, 0) AS rate,
    lag(rate) OVER (PARTITION BY check_number ORDER BY delivery_id) AS previous_rate
FROM results
