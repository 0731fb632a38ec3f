SELECT delivery_id, count(*) AS rows_received, count(DISTINCT revision_seq) AS rows_appended,
    count(DISTINCT revision_seq) FILTER (usable) AS rows_usable,
    count(DISTINCT revision_seq) FILTER (NOT usable) AS rows_skipped,
    count(DISTINCT recipient_state) AS states,
    min(received_at) AT TIME ZONE 'UTC' AS first_received, max(received_at) AT TIME ZONE 'UTC' AS last_received,
    (sum(count(DISTINCT revision_seq)) OVER (ORDER BY delivery_id))::BIGINT AS layer_rows
FROM $parsed_rows
WHERE source = 'revision'
GROUP BY delivery_id
