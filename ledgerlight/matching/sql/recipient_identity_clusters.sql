WITH RECURSIVE held AS (
    SELECT recipient_id, unnest(['npi:' || recipient_npi, 'ccn:' || teaching_hospital_ccn,
        md5(left(recipient_zip_code, 5))
            || translate(recipient_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')]) AS token
    FROM $dim_recipient
), reached (recipient_id, other) AS (
    SELECT recipient_id, recipient_id FROM $dim_recipient
    UNION
    SELECT reached.recipient_id, b.recipient_id
    FROM reached JOIN held a ON a.recipient_id = reached.other JOIN held b USING (token)
)
SELECT recipient_id, cluster_id, count(*) OVER cluster AS cluster_size,
    coalesce(sum(amount) OVER cluster, 0)::DOUBLE AS cluster_amount
FROM (SELECT recipient_id, min(other) AS cluster_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT recipient_id, sum(payment_amount) AS amount FROM $feed_payments GROUP BY ALL) USING (recipient_id)
WINDOW cluster AS (PARTITION BY cluster_id)
