SELECT name_of_third_party_entity AS entity_name, count(*) AS payment_count,
    count(DISTINCT recipient_id) AS recipient_count, count(DISTINCT manufacturer_id) AS manufacturer_count,
    sum(payment_amount)::DOUBLE AS total_amount,
    sum(if(lower(charity_indicator) = 'yes', payment_amount, 0))::DOUBLE AS charity_amount
FROM $feed_payments
WHERE name_of_third_party_entity IS NOT NULL
GROUP BY ALL
