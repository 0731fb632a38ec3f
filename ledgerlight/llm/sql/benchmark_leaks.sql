WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[^[:space:][:punct:]]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, array_to_string(words[start:start + width - 1], ' ') AS shingle
    FROM words, widths, generate_series(1, len(words) - width + 1) AS starts(start)
    WHERE NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING containment >= 0.8
