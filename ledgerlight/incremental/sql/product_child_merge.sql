SELECT record_id, n AS product_number, product_names[n] AS product_name, product_categories[n] AS product_category,
    covered_indicators[n] AS covered_indicator, product_types[n] AS product_type, ndcs[n] AS ndc, pdis[n] AS pdi,
    source = 'revision' AS revised
FROM (SELECT *, unnest(slots) AS n FROM $merged_rows WHERE accepted)
