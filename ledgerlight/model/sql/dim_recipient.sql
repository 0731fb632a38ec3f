SELECT * EXCLUDE (feed_seq)
FROM $recipient_sightings
QUALIFY row_number() OVER (PARTITION BY recipient_id ORDER BY feed_seq) = 1
