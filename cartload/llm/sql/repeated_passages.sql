-- uses: document_words
WITH word_rows AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS position, unnest(words) AS word
    FROM document_words
),
windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS passage
    FROM word_rows
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    )
    QUALIFY position + 34 <= n
),
repeated AS (
    SELECT doc_id, position FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
),
covered AS (
    SELECT doc_id, unnest(range(position, position + 35)) AS position FROM repeated
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM word_rows ANTI JOIN covered USING (doc_id, position)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
