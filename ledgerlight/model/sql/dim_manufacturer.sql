SELECT manufacturer_key AS manufacturer_id,
    coalesce(s.manufacturer_name, s.manufacturer_id, 'MISSING-MANUFACTURER') AS manufacturer_name,
    manufacturer_state, manufacturer_country
FROM $staged_feed s
QUALIFY row_number() OVER (PARTITION BY manufacturer_key ORDER BY feed_seq) = 1
