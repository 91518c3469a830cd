WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
postings AS (SELECT term, doc_id, count(*) AS tf FROM document_terms GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM document_terms GROUP BY ALL),
corpus AS (SELECT count(*) AS n_documents, sum(n)::BIGINT AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, n_documents
),
norms AS (SELECT doc_id, 50 + 50 * n * n_documents // n_terms AS m FROM lengths, corpus),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
