WITH seen AS (
    SELECT if(attribute LIKE 'manufacturer%', 'manufacturer', 'recipient') AS dimension,
        if(dimension = 'manufacturer', manufacturer_key, recipient_id) AS key_value, attribute, value, feed_seq
    FROM $staged_feed UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        manufacturer_name, manufacturer_state, manufacturer_country,
        covered_recipient_npi, recipient_city, recipient_state, recipient_zip_code, covered_recipient_specialty_1))
), kept AS (
    SELECT *, first_value(value) OVER (PARTITION BY dimension, key_value, attribute ORDER BY feed_seq) AS kept_value
    FROM seen
    WHERE key_value IS NOT NULL
)
SELECT dimension, key_value, attribute, kept_value, count(DISTINCT [value]) AS distinct_values,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS rows_differing
FROM kept
GROUP BY ALL
HAVING distinct_values > 1
