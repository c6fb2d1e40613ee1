SELECT
    doc_id,
    source,
    coalesce(text, '') AS body,
    translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS lowered_words
FROM documents
