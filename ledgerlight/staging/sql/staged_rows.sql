-- The first usable row of each record, within each feed.
SELECT * FROM $parsed_rows
WHERE usable
QUALIFY row_number() OVER (PARTITION BY source, record_id ORDER BY feed_seq) = 1
