WITH differing AS (
    SELECT record_id, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT record_id, column_name FROM $field_texts WHERE source = 'current'
          GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY ALL
), contents AS (
    SELECT feed_seq, list(value ORDER BY column_name) AS content FROM $field_texts WHERE source = 'current' GROUP BY ALL
)
SELECT record_id, count(*) AS copies, count(DISTINCT content) AS versions, min(feed_seq) AS kept_seq,
    coalesce(min(names), '') AS differing_columns, (max(payment_amount) - min(payment_amount))::DOUBLE AS amount_spread
FROM $parsed_rows JOIN contents USING (feed_seq) LEFT JOIN differing USING (record_id)
WHERE source = 'current'
GROUP BY record_id
HAVING count(*) > 1
