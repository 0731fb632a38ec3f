WITH named AS (
    SELECT record_id, product_name, count(*) OVER (PARTITION BY product_name) AS baskets
    FROM (SELECT DISTINCT record_id, product_name FROM $feed_products WHERE product_name IS NOT NULL)
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS payment_count,
    sum(payment_amount)::DOUBLE AS associated_amount,
    count(*) * (SELECT count(DISTINCT record_id) FROM named) / min(a.baskets * b.baskets) AS lift
FROM named a JOIN named b USING (record_id) JOIN $feed_payments USING (record_id)
WHERE a.product_name < b.product_name
GROUP BY a.product_name, b.product_name
