WITH marked AS (
    SELECT manufacturer_id, recipient_id, payment_amount,
        bool_or((lower(physician_ownership_indicator) = 'yes') IS TRUE)
            OVER (PARTITION BY manufacturer_id, recipient_id) AS owns
    FROM $feed_payments
    WHERE recipient_id IS NOT NULL
)
SELECT manufacturer_id,
    count(DISTINCT recipient_id) FILTER (owns) AS owner_count,
    sum(if(owns, payment_amount, 0))::DOUBLE AS owner_amount,
    count(DISTINCT recipient_id) FILTER (NOT owns) AS other_count,
    sum(if(owns, 0, payment_amount))::DOUBLE AS other_amount,
    (owner_amount / owner_count) / (nullif(other_amount, 0) / other_count) AS owner_premium
FROM marked
GROUP BY manufacturer_id
HAVING bool_or(owns)
