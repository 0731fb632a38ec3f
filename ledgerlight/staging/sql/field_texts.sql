-- One row per usable row and staged column other than the id, with the value as text.
SELECT DISTINCT source, feed_seq, record_id, column_name, value
FROM (
    SELECT source, feed_seq, record_id, change_type, covered_recipient_type, teaching_hospital_id,
        teaching_hospital_ccn, teaching_hospital_name, covered_recipient_profile_id, covered_recipient_npi,
        covered_recipient_first_name, covered_recipient_last_name, recipient_city, recipient_state, recipient_zip_code,
        recipient_country, covered_recipient_specialty_1, manufacturer_id, manufacturer_name, manufacturer_state,
        manufacturer_country, form_of_payment, nature_of_payment, dispute_status, related_product_indicator,
        COLUMNS(['total_amount_of_payment_usdollars', 'date_of_payment', 'number_of_payments', 'program_year',
            'payment_publication_date'])::VARCHAR,
        COLUMNS('name_of_drug_or_device_or_supply_(\d)') AS 'product_name_\1',
        COLUMNS('product_category_or_therapeutic_area_(\d)') AS 'product_category_\1',
        COLUMNS('covered_or_noncovered_indicator_(\d)') AS 'covered_indicator_\1',
        COLUMNS('indicate_drug_or_device_or_supply_(\d)') AS 'product_type_\1',
        COLUMNS('associated_drug_or_biological_ndc_(\d)') AS 'ndc_\1',
        COLUMNS('associated_device_or_supply_pdi_(\d)') AS 'pdi_\1'
    FROM $parsed_rows
    WHERE usable
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source, feed_seq, record_id))))
