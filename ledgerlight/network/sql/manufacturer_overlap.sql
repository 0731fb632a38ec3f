WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY manufacturer_id) AS size
    FROM (SELECT DISTINCT manufacturer_id, recipient_id FROM $feed_payments WHERE recipient_id IS NOT NULL)
), shared AS (
    SELECT a.manufacturer_id, b.manufacturer_id AS other_id, count(*) AS shared_recipients,
        count(*) / (min(a.size + b.size) - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (recipient_id)
    WHERE a.manufacturer_id <> b.manufacturer_id
    GROUP BY ALL
)
SELECT manufacturer_id,
    (row_number() OVER (PARTITION BY manufacturer_id ORDER BY similarity DESC, other_id))::INT AS position,
    other_id, shared_recipients, similarity
FROM shared
QUALIFY position <= 5
