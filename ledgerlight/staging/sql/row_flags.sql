SELECT record_id, feed_seq, dq_flags FROM $staged_feed WHERE dq_flags IS NOT NULL
