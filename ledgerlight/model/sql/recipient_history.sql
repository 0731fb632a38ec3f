WITH days AS (
    SELECT recipient_id, date_of_payment AS day, state,
        translate(recipient_city, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS city
    FROM $staged_feed
    WHERE recipient_id IS NOT NULL AND day IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipient_id, day ORDER BY feed_seq DESC) = 1
), stays AS (
    SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY day)
        - row_number() OVER (PARTITION BY recipient_id, state, city ORDER BY day) AS stay
    FROM days
)
SELECT recipient_id, (row_number() OVER by_start)::INT AS version, state AS recipient_state, city AS recipient_city,
    min(day) AS valid_from, lead(min(day)) OVER by_start AS valid_to, count(*) AS days_seen
FROM stays
GROUP BY recipient_id, state, city, stay
WINDOW by_start AS (PARTITION BY recipient_id ORDER BY min(day))
