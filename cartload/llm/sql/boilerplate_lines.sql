-- uses: document_words
WITH lines AS (
    SELECT
        doc_id,
        generate_subscripts(string_split(body, chr(10)), 1) AS position,
        unnest(string_split(body, chr(10))) AS line,
        regexp_replace(
            unnest(string_split(lowered, chr(10))), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'
        ) AS line_key
    FROM document_words
),
judged AS (
    SELECT *,
        line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped
    FROM lines
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
