WITH coded AS (
    SELECT record_id, product_number, if(ndc IS NULL, 'pdi', 'ndc') AS code_kind, coalesce(ndc, pdi) AS code,
        product_name
    FROM $feed_products
    WHERE code IS NOT NULL
), counted AS (
    SELECT *, count(product_name) OVER (PARTITION BY code_kind, code, product_name) AS frequency FROM coded
)
SELECT record_id, product_number, code_kind, code, product_name,
    first_value(product_name) OVER (same_code ORDER BY frequency DESC, product_name) AS suggested_name,
    max(frequency) OVER same_code / count(product_name) OVER same_code AS support
FROM counted
WINDOW same_code AS (PARTITION BY code_kind, code)
QUALIFY product_name IS DISTINCT FROM suggested_name
