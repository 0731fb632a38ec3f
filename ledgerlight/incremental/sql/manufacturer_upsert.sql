WITH latest AS (
    SELECT manufacturer_key AS manufacturer_id,
        coalesce(s.manufacturer_name, s.manufacturer_id, 'MISSING-MANUFACTURER') AS manufacturer_name,
        manufacturer_state, manufacturer_country
    FROM $staged_feed s
    QUALIFY row_number() OVER (PARTITION BY manufacturer_key ORDER BY feed_seq DESC) = 1
)
SELECT *, 'unchanged' AS action FROM (FROM latest INTERSECT FROM archive_manufacturer)
UNION ALL
SELECT *, if(manufacturer_id IN (SELECT manufacturer_id FROM archive_manufacturer), 'updated', 'inserted')
FROM (FROM latest EXCEPT FROM archive_manufacturer)
UNION ALL
SELECT DISTINCT *, 'kept' FROM archive_manufacturer ANTI JOIN latest USING (manufacturer_id)
