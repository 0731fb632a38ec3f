WITH RECURSIVE paid AS (
    SELECT ['manufacturer', manufacturer_id] AS payer, ['recipient', recipient_id] AS payee,
        sum(payment_amount) AS weight
    FROM $feed_payments
    WHERE recipient_id IS NOT NULL
    GROUP BY ALL
    HAVING weight > 0
), arcs AS (
    SELECT node, neighbour, weight / sum(weight) OVER (PARTITION BY node) AS share, count(DISTINCT node) OVER () AS n
    FROM (SELECT payer AS node, payee AS neighbour, weight FROM paid UNION ALL SELECT payee, payer, weight FROM paid)
), scores (step, node, degree, score) AS (
    SELECT 0, node, count(*), 1 / min(n) FROM arcs GROUP BY node
    UNION ALL
    SELECT step + 1, neighbour, count(*), 0.15 / min(n) + 0.85 * sum(score * share)
    FROM scores JOIN arcs USING (node)
    WHERE step < 20
    GROUP BY step, neighbour
)
SELECT node[1] AS node_type, node[2] AS node_id, degree, score FROM scores WHERE step = 20
