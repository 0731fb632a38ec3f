-- The recipient as each staged row describes it.
SELECT feed_seq, recipient_id, coalesce(covered_recipient_type, 'Unknown') AS recipient_type,
    covered_recipient_profile_id, covered_recipient_npi AS recipient_npi, teaching_hospital_id, teaching_hospital_ccn,
    if(recipient_id LIKE 'TH-%', teaching_hospital_name,
        nullif(concat_ws(' ', covered_recipient_first_name, covered_recipient_last_name), '')) AS recipient_name,
    recipient_city, recipient_state, recipient_zip_code, recipient_country,
    covered_recipient_specialty_1 AS primary_specialty
FROM $staged_feed
WHERE recipient_id IS NOT NULL
