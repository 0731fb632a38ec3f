WITH names AS (
    SELECT manufacturer_id, manufacturer_name,
        nullif(upper(regexp_replace(manufacturer_name, '[^A-Za-z0-9]', '', 'g')), '') AS text
    FROM $dim_manufacturer
)
SELECT sought.manufacturer_id, known.manufacturer_id AS matched_id, known.manufacturer_name AS matched_name,
    levenshtein(sought.text, known.text)::INT AS distance
FROM names sought
LEFT JOIN names known ON known.manufacturer_id NOT LIKE 'MISSING-%' AND levenshtein(sought.text, known.text) <= 2
WHERE sought.manufacturer_id LIKE 'MISSING-%' AND sought.manufacturer_id <> 'MISSING-MANUFACTURER'
QUALIFY row_number() OVER (PARTITION BY sought.manufacturer_id ORDER BY distance, matched_id) = 1
