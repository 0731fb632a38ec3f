SELECT count(*) AS rows_read, count(*) FILTER (usable) AS staged, count(*) FILTER (NOT usable) AS skipped,
    count(DISTINCT record_id) FILTER (usable) AS stored
FROM $parsed_rows
WHERE source = 'current'
