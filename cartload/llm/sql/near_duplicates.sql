-- uses: document_words
WITH RECURSIVE sets AS (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(lowered_words[start:start + 3], ' ')
            FOR start IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
        ]) AS shingles
    FROM document_words
),
postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT
    doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id, count(*) AS component_size
FROM sets JOIN reachable USING (doc_id)
GROUP BY ALL
