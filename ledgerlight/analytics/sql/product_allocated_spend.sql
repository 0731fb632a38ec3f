SELECT product_name, product_type, count(DISTINCT record_id) AS payment_count,
    sum((cents + ways - place) // ways) / 100 AS allocated_amount, sum(cents) / 100 AS associated_amount
FROM (
    SELECT record_id, product_name, product_type, (payment_amount::DECIMAL(38, 2) * 100)::BIGINT AS cents,
        count(*) OVER (PARTITION BY record_id) AS ways,
        row_number() OVER (PARTITION BY record_id ORDER BY product_number) AS place
    FROM $feed_payments LEFT JOIN $feed_products USING (record_id)
)
GROUP BY ALL
