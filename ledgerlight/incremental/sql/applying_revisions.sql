-- The revisions that carry a new version, each message once.
SELECT DISTINCT * FROM $parsed_rows
WHERE source = 'revision' AND usable AND upper(change_type) IN ('NEW', 'ADD', 'CHANGE')
