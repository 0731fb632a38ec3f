SELECT record_id, feed_seq, dq_flags, change_type, covered_recipient_type, teaching_hospital_id, teaching_hospital_ccn,
    teaching_hospital_name, covered_recipient_profile_id, covered_recipient_npi, covered_recipient_first_name,
    covered_recipient_last_name, recipient_city, recipient_state, recipient_zip_code, recipient_country,
    covered_recipient_specialty_1, manufacturer_id, manufacturer_name, manufacturer_state, manufacturer_country,
    payment_amount::DOUBLE AS total_amount_of_payment_usdollars, date_of_payment, number_of_payments, form_of_payment,
    nature_of_payment, dispute_status, related_product_indicator, program_year, payment_publication_date,
    product_names[1] AS product_name_1, product_categories[1] AS product_category_1,
    covered_indicators[1] AS covered_indicator_1, product_types[1] AS product_type_1,
    ndcs[1] AS ndc_1, pdis[1] AS pdi_1,
    product_names[2] AS product_name_2, product_categories[2] AS product_category_2,
    covered_indicators[2] AS covered_indicator_2, product_types[2] AS product_type_2,
    ndcs[2] AS ndc_2, pdis[2] AS pdi_2,
    product_names[3] AS product_name_3, product_categories[3] AS product_category_3,
    covered_indicators[3] AS covered_indicator_3, product_types[3] AS product_type_3,
    ndcs[3] AS ndc_3, pdis[3] AS pdi_3,
    product_names[4] AS product_name_4, product_categories[4] AS product_category_4,
    covered_indicators[4] AS covered_indicator_4, product_types[4] AS product_type_4,
    ndcs[4] AS ndc_4, pdis[4] AS pdi_4,
    product_names[5] AS product_name_5, product_categories[5] AS product_category_5,
    covered_indicators[5] AS covered_indicator_5, product_types[5] AS product_type_5,
    ndcs[5] AS ndc_5, pdis[5] AS pdi_5
FROM $staged_feed
