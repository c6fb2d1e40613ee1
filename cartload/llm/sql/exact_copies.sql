-- uses: document_words
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept,
    sha256(lowered) AS text_sha256
FROM document_words
WINDOW copies AS (PARTITION BY lowered)
