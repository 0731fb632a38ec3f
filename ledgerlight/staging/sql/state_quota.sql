SELECT run, feed_seq, state, row_number() OVER (PARTITION BY run, state ORDER BY feed_seq) AS position, record_id
FROM payment_feed
JOIN (VALUES
    ('default', 'TX', 125000), ('default', 'NY', 125000),
    ('three_states', 'TX', 33333), ('three_states', 'NY', 33333), ('three_states', 'CA', 33333),
    ('smoke', 'TX', 2000),
    ('uneven', 'CA', 100), ('uneven', 'NY', 100)
) AS quotas (run, state, quota) ON state = upper(recipient_state)
QUALIFY position <= quota
