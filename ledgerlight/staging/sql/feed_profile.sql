WITH cells AS (
    SELECT column_name, raw,
        nullif(regexp_replace(raw, '\A[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '') AS value
    FROM payment_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (feed_seq))))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency FROM cells
)
SELECT column_name, count(frequency) - count(value) AS missing_count, count(*) FILTER (value <> raw) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_count
FROM (DESCRIBE SELECT * EXCLUDE (feed_seq) FROM payment_feed) LEFT JOIN counted USING (column_name)
GROUP BY column_name
