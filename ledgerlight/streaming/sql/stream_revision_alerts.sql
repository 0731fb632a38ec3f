SELECT r.revision_seq, record_id, p.payment_amount::DOUBLE AS old_amount, r.payment_amount::DOUBLE AS new_amount,
    p.payment_amount <> r.payment_amount AS amount_changed,
    p.recipient_id IS DISTINCT FROM r.recipient_id AS recipient_changed,
    (lower(r.dispute_status) = 'yes') IS TRUE AND (lower(p.dispute_status) = 'yes') IS NOT TRUE AS newly_disputed
FROM $applying_revisions r JOIN $feed_payments p USING (record_id)
WHERE amount_changed OR recipient_changed OR newly_disputed
