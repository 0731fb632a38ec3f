SELECT recipient_id, specialty, min(right(slot, 1)::INT) AS first_slot, count(DISTINCT record_id) AS record_count,
    specialty IS NOT DISTINCT FROM primary_specialty AS is_primary
FROM $staged_feed UNPIVOT (specialty FOR slot IN (COLUMNS('covered_recipient_specialty_')))
JOIN $dim_recipient USING (recipient_id)
GROUP BY ALL
