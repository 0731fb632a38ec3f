SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, count(*) AS row_count,
    count(*) FILTER (NOT usable) AS skipped, count(dq_flags) FILTER (usable) AS flagged,
    coalesce(sum(payment_amount) FILTER (usable), 0)::DOUBLE AS total_amount
FROM (SELECT DISTINCT * FROM $parsed_rows WHERE source = 'revision')
GROUP BY ALL
