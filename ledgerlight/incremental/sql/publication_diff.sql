SELECT staged.record_id, earlier.column_name, earlier.value AS old_value, later.value AS new_value
FROM $staged_feed staged
JOIN $merged_rows winner USING (record_id)
JOIN $field_texts earlier ON earlier.source = 'current' AND earlier.feed_seq = staged.feed_seq
JOIN $field_texts later ON later.source = 'revision' AND later.feed_seq = winner.revision_seq
WHERE earlier.column_name = later.column_name AND earlier.value IS DISTINCT FROM later.value
    AND earlier.column_name NOT IN ('change_type', 'payment_publication_date')
