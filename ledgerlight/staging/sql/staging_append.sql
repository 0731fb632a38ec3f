SELECT record_id, CASE source WHEN 'current' THEN 1 ELSE 2 END AS load_number, feed_seq AS source_seq, change_type,
    payment_amount::DOUBLE AS total_amount_of_payment_usdollars, date_of_payment, dq_flags
FROM $staged_rows
WHERE source IN ('current', 'revision')
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY load_number) = 1
