-- Each record's winning revision, else its staged row.
SELECT *, bool_or(source = 'current') OVER (PARTITION BY record_id) AS in_feed
FROM (SELECT * FROM $staged_feed UNION ALL SELECT * FROM $applying_revisions)
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY source = 'current', payment_publication_date DESC NULLS LAST, revision_seq DESC) = 1
