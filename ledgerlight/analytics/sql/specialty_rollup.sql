WITH levels AS (
    SELECT recipient_id, payment_amount, string_split(primary_specialty, '|') AS path,
        unnest(generate_series(1, len(path))) AS depth
    FROM $feed_payments JOIN $dim_recipient USING (recipient_id)
), nodes AS (
    SELECT path[:depth] AS prefix, depth, count(*) AS payment_count, count(DISTINCT recipient_id) AS recipient_count,
        sum(payment_amount) AS total
    FROM levels
    GROUP BY ALL
)
SELECT list_aggregate(node.prefix, 'string_agg', '|') AS specialty_path, node.depth::INT AS depth, node.payment_count,
    node.recipient_count, node.total::DOUBLE AS total_amount,
    node.total / nullif(coalesce(parent.total, (SELECT sum(total) FROM nodes WHERE depth = 1)), 0) AS share_of_parent
FROM nodes node LEFT JOIN nodes parent ON parent.prefix = array_pop_back(node.prefix)
