WITH lost AS (
    SELECT if(p.payment_amount IS NULL, f.total_amount_of_payment_usdollars, NULL) AS total_amount_of_payment_usdollars,
        if(p.number_of_payments IS NULL, f.number_of_payments_included_in_total, NULL) AS number_of_payments,
        if(p.program_year IS NULL, f.program_year, NULL) AS program_year,
        if(p.date_of_payment IS NULL, f.date_of_payment, NULL) AS date_of_payment,
        if(p.payment_publication_date IS NULL, f.payment_publication_date, NULL) AS payment_publication_date
    FROM payment_feed f JOIN $parsed_rows p ON p.source = 'current' AND p.feed_seq = f.feed_seq
), counted AS (
    SELECT column_name, regexp_replace(raw, '\A[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS value,
        count(*) AS frequency
    FROM lost UNPIVOT (raw FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
    sum(frequency)::BIGINT AS row_count, count(*) AS distinct_values,
    first(value ORDER BY frequency DESC, value) AS commonest_value
FROM counted
WHERE value <> ''
GROUP BY ALL
