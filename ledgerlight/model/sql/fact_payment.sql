SELECT record_id, manufacturer_id, recipient_id, payment_amount::DOUBLE AS payment_amount, payment_date,
    number_of_payments, program_year, payment_publication_date AS publication_date, nature_of_payment, form_of_payment,
    change_type, dispute_status, related_product_indicator
FROM $feed_payments
