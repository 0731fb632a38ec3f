WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS core FROM lines
), judged AS (
    SELECT *, core IN (SELECT core FROM trimmed WHERE core <> '' GROUP BY core HAVING count(DISTINCT [source]) >= 5)
        AS goes
    FROM trimmed
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
