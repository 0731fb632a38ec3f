SELECT manufacturer_key AS manufacturer_id, count(*) AS payment_count,
    sum(payment_amount)::DOUBLE AS total_payment_amount, count(revision_seq) AS revised_count
FROM $merged_rows
WHERE accepted
GROUP BY manufacturer_key
