WITH unkeyed AS (
    SELECT * EXCLUDE (recipient_id) FROM $staged_feed WHERE recipient_id IS NULL
), found AS (
    SELECT record_id, 1 AS priority, 'npi' AS rule, recipient_id
    FROM unkeyed JOIN $dim_recipient ON covered_recipient_npi = recipient_npi
    UNION ALL SELECT record_id, 2, 'ccn', recipient_id
    FROM unkeyed JOIN $dim_recipient USING (teaching_hospital_ccn)
    UNION ALL SELECT record_id, 3, 'name_zip', recipient_id
    FROM unkeyed u JOIN $dim_recipient r ON left(u.recipient_zip_code, 5) = left(r.recipient_zip_code, 5)
        AND translate(covered_recipient_first_name || ' ' || covered_recipient_last_name,
                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = translate(recipient_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
)
SELECT record_id, rule AS matched_by, count(deciding.recipient_id) AS candidates,
    CASE WHEN candidates = 1 THEN min(deciding.recipient_id) END AS recipient_id
FROM unkeyed
LEFT JOIN (FROM found QUALIFY priority = min(priority) OVER (PARTITION BY record_id)) deciding USING (record_id)
GROUP BY record_id, rule
