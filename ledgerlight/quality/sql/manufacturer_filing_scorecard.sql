WITH judged AS (
    SELECT manufacturer_key, dq_flags IS NOT NULL AS is_flagged, NOT accepted AS is_rejected,
        (year(date_of_payment) <> program_year) IS TRUE AS is_misdated,
        record_id IN (SELECT record_id FROM $applying_revisions) AS is_revised
    FROM $staged_feed
)
SELECT manufacturer_key AS manufacturer_id, count(*) AS record_count, count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_misdated) AS misdated,
    count(*) FILTER (is_revised) AS revised,
    avg(if(is_flagged OR is_rejected OR is_misdated OR is_revised, 0, 1)) AS sound_share
FROM judged
GROUP BY ALL
