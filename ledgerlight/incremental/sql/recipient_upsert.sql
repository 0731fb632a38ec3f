WITH latest AS (
    SELECT * EXCLUDE (feed_seq) FROM $recipient_sightings
    QUALIFY row_number() OVER (PARTITION BY recipient_id ORDER BY feed_seq DESC) = 1
)
SELECT *, 'unchanged' AS action FROM (FROM latest INTERSECT FROM archive_recipient)
UNION ALL
SELECT *, if(recipient_id IN (SELECT recipient_id FROM archive_recipient), 'updated', 'inserted')
FROM (FROM latest EXCEPT FROM archive_recipient)
UNION ALL
SELECT DISTINCT *, 'kept' FROM archive_recipient ANTI JOIN latest USING (recipient_id)
