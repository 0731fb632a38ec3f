WITH runs (run_number, mode, states, max_records, quota) AS (
    VALUES (1, 'load', 'TX', 2000, 2000), (2, 'load', NULL, NULL, NULL), (3, 'load', 'NY,TX', 250000, 125000),
        (4, 'revise', 'NY,TX', NULL, NULL)
), tested AS (
    SELECT run_number, record_id, payment_amount,
        if(mode = 'revise', payment_publication_date, NULL) AS published, if(mode = 'load', feed_seq, -feed_seq) AS turn,
        CASE
            WHEN states IS NOT NULL AND list_contains(string_split(states, ','), slice_state) IS NOT TRUE THEN 'outside'
            WHEN row_number() OVER (PARTITION BY run_number, slice_state ORDER BY feed_seq) > quota THEN 'over_quota'
            WHEN NOT usable THEN 'skipped'
            WHEN mode = 'revise' AND (upper(change_type) IN ('NEW', 'ADD', 'CHANGE')) IS NOT TRUE THEN 'ignored'
        END AS lost
    FROM runs JOIN $parsed_rows ON source = if(mode = 'load', 'current', 'revision')
), judged AS (
    SELECT *, coalesce(lost, if(row_number() OVER contest = 1, 'stored', 'ignored')) AS outcome
    FROM tested
    WINDOW contest AS (PARTITION BY run_number, lost, record_id ORDER BY published DESC NULLS LAST, turn)
), held AS (
    SELECT runs.run_number, payment_amount
    FROM runs JOIN judged ON judged.run_number IN (runs.run_number, least(runs.run_number, 3)) AND outcome = 'stored'
    QUALIFY row_number() OVER (PARTITION BY runs.run_number, record_id ORDER BY judged.run_number DESC) = 1
)
SELECT runs.run_number, mode, states, max_records::BIGINT AS max_records, count(outcome) AS rows_read,
    count(*) FILTER (outcome = 'outside') AS rows_outside, count(*) FILTER (outcome = 'over_quota') AS rows_over_quota,
    count(*) FILTER (outcome = 'skipped') AS rows_skipped, count(*) FILTER (outcome = 'stored') AS rows_stored,
    count(*) FILTER (outcome = 'ignored') AS rows_ignored,
    (SELECT count(*) FROM held WHERE held.run_number = runs.run_number) AS staging_rows,
    (SELECT coalesce(sum(payment_amount), 0)::DOUBLE FROM held WHERE held.run_number = runs.run_number) AS staging_amount
FROM runs LEFT JOIN judged ON judged.run_number = runs.run_number
GROUP BY runs.run_number, mode, states, max_records
