WITH RECURSIVE held AS (
    SELECT DISTINCT manufacturer_key AS id, nullif(upper(regexp_replace(
        unnest([manufacturer_name, submitting_manufacturer_or_gpo_name]), '[^A-Za-z0-9]', '', 'g')), '') AS token
    FROM $staged_feed
    WHERE manufacturer_key <> 'MISSING-MANUFACTURER'
), reached (manufacturer_id, other) AS (
    SELECT manufacturer_id, manufacturer_id FROM $dim_manufacturer
    UNION
    SELECT manufacturer_id, b.id FROM reached JOIN held a ON a.id = reached.other JOIN held b USING (token)
)
SELECT manufacturer_id, family_id, count(*) OVER kin AS family_size,
    coalesce(sum(amount) OVER kin, 0)::DOUBLE AS family_amount
FROM (SELECT manufacturer_id, min(other) AS family_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT manufacturer_id, sum(payment_amount) AS amount FROM $feed_payments GROUP BY ALL)
    USING (manufacturer_id)
WINDOW kin AS (PARTITION BY family_id)
