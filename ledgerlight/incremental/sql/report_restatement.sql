-- The whole state is rebuilt for every delivery. Step 0 is the feed alone.
WITH steps AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of NULLS FIRST) - 1 AS step
    FROM (SELECT delivery_id AS as_of FROM payment_revisions UNION SELECT NULL)
), states AS (
    SELECT as_of, step, nature_of_payment, payment_amount, accepted
    FROM (SELECT * FROM $staged_feed UNION ALL SELECT * FROM $applying_revisions)
    JOIN steps ON source = 'current' OR delivery_id <= as_of
    QUALIFY row_number() OVER (PARTITION BY step, record_id
        ORDER BY source = 'current', payment_publication_date DESC NULLS LAST, revision_seq DESC) = 1
), totals AS (
    SELECT as_of, step, nature_of_payment, count(*) AS payment_count, sum(payment_amount) AS total
    FROM states WHERE accepted GROUP BY ALL
)
SELECT t.as_of AS delivery_id, t.nature_of_payment, t.payment_count, t.total::DOUBLE AS total_payment_amount,
    (t.total - coalesce(earlier.total, 0))::DOUBLE AS amount_change
FROM totals t
LEFT JOIN totals earlier
    ON earlier.step = t.step - 1 AND earlier.nature_of_payment IS NOT DISTINCT FROM t.nature_of_payment
WHERE t.step > 0
