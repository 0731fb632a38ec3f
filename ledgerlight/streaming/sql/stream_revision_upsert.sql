SELECT record_id, revision_seq, count(*) OVER (PARTITION BY record_id) AS versions,
    payment_amount::DOUBLE AS total_amount_of_payment_usdollars, nature_of_payment, dispute_status,
    payment_publication_date
FROM $applying_revisions
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY payment_publication_date DESC NULLS LAST, revision_seq DESC) = 1
