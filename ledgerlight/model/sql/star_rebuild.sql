SELECT record_id, payment_amount::DOUBLE AS payment_amount, manufacturer_id, m.manufacturer_name, recipient_id,
    recipient_name, primary_specialty, len(slots)::INT AS product_count
FROM $feed_payments JOIN $dim_manufacturer m USING (manufacturer_id) LEFT JOIN $dim_recipient USING (recipient_id)
