WITH amounts AS (
    SELECT payment_amount::DOUBLE AS amount FROM $feed_payments WHERE payment_amount > 0
), bins AS (
    SELECT *, low * pow(high / low, (bin - 1) / 49) AS lower_edge, low * pow(high / low, bin / 49) AS upper_edge
    FROM (SELECT min(amount) AS low, max(amount) AS high, unnest(range(1, 50))::INT AS bin FROM amounts)
    WHERE low IS NOT NULL
)
SELECT bin, lower_edge, upper_edge, count(amount) AS payment_count
FROM bins LEFT JOIN amounts ON CASE
    WHEN low = high THEN bin = 1
    WHEN amount = high THEN bin = 49
    ELSE amount >= lower_edge AND amount < upper_edge
END
GROUP BY ALL
