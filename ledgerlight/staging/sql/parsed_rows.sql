-- Every row of the three feeds, cleaned, typed and flagged. feed_seq is the message number for revisions.
WITH raw AS (
    SELECT 'current' AS source, * FROM payment_feed
    UNION ALL BY NAME SELECT 'prior' AS source, * FROM prior_feed
    UNION ALL BY NAME SELECT 'revision' AS source, revision_seq AS feed_seq, * FROM payment_revisions
), cleaned AS (
    SELECT source, feed_seq, revision_seq, delivery_id, received_at, upper(recipient_state) AS slice_state,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (source, feed_seq, revision_seq, delivery_id, received_at)),
            '\A[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '')
    FROM raw
), typed AS (
    SELECT * REPLACE (
            try_cast(regexp_extract(total_amount_of_payment_usdollars, number_pattern) AS DECIMAL(18, 2))
                AS total_amount_of_payment_usdollars,
            try_cast(trunc(try_cast(regexp_extract(program_year, number_pattern) AS DECIMAL(38, 18))) AS BIGINT)
                AS program_year,
            try_strptime(regexp_extract(date_of_payment, date_pattern), '%m/%d/%Y')::DATE AS date_of_payment,
            try_strptime(regexp_extract(payment_publication_date, date_pattern), '%m/%d/%Y')::DATE
                AS payment_publication_date),
        try_cast(trunc(try_cast(regexp_extract(number_of_payments_included_in_total, number_pattern)
            AS DECIMAL(38, 18))) AS BIGINT) AS number_of_payments,
        date_of_payment IS NOT NULL AS date_was_given,
        applicable_manufacturer_or_gpo_id AS manufacturer_id,
        applicable_manufacturer_or_gpo_name AS manufacturer_name,
        applicable_manufacturer_or_gpo_state AS manufacturer_state,
        applicable_manufacturer_or_gpo_country AS manufacturer_country,
        form_of_payment_or_transfer_of_value AS form_of_payment,
        nature_of_payment_or_transfer_of_value AS nature_of_payment,
        dispute_status_for_publication AS dispute_status,
        [*COLUMNS('name_of_drug_or_device_or_supply_')] AS product_names,
        [*COLUMNS('product_category_or_therapeutic_area_')] AS product_categories,
        [*COLUMNS('covered_or_noncovered_indicator_')] AS covered_indicators,
        [*COLUMNS('indicate_drug_or_device_or_supply_')] AS product_types,
        [*COLUMNS('associated_drug_or_biological_ndc_')] AS ndcs,
        [*COLUMNS('associated_device_or_supply_pdi_')] AS pdis
    FROM (
        SELECT *, '\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z' AS number_pattern, '\A\d\d?/\d\d?/\d{4}\z' AS date_pattern
        FROM cleaned
    )
)
SELECT *,
    record_id IS NOT NULL AND total_amount_of_payment_usdollars IS NOT NULL AS usable,
    [n FOR n IN [1, 2, 3, 4, 5]
        IF coalesce(product_names[n], product_categories[n], product_types[n], ndcs[n], pdis[n]) IS NOT NULL] AS slots,
    nullif(concat_ws(',',
        CASE WHEN manufacturer_id IS NULL THEN 'missing_manufacturer_id' END,
        CASE WHEN coalesce(covered_recipient_profile_id, teaching_hospital_id) IS NULL THEN 'unbuildable_recipient' END,
        CASE WHEN date_was_given AND date_of_payment IS NULL THEN 'unparsed_payment_date' END,
        CASE WHEN total_amount_of_payment_usdollars < 0 THEN 'negative_amount' END,
        CASE WHEN lower(related_product_indicator) = 'yes' AND len(slots) = 0
            THEN 'product_indicator_without_product' END), '') AS dq_flags,
    coalesce(manufacturer_id,
        'MISSING-' || translate(manufacturer_name, ' abcdefghijklmnopqrstuvwxyz', '_ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        'MISSING-MANUFACTURER') AS manufacturer_key,
    coalesce('CR-' || covered_recipient_profile_id, 'TH-' || teaching_hospital_id) AS recipient_id,
    translate(recipient_state, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS state,
    total_amount_of_payment_usdollars AS payment_amount,
    payment_amount >= 0 AND coalesce(number_of_payments, 0) >= 0
        AND coalesce(program_year, 2013) BETWEEN 2013 AND 2030 AS accepted
FROM typed
