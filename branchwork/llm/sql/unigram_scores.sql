-- folds (doc_id, held_out) says which documents are held out. The end token is written as a space, which no word is.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
