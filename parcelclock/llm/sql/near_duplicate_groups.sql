-- Each document's component under 80% similarity of two-word shingles, by comparing all pairs.
WITH RECURSIVE split_texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingle_sets AS (
    SELECT doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([two[1] || ' ' || two[2] FOR two IN list_zip(words[:-2], words[2:])])
           END AS shingles
    FROM split_texts
), shingle_rows AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets
), similar_documents AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM shingle_rows a JOIN shingle_rows b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable_documents(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable_documents JOIN similar_documents ON a = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM shingle_sets JOIN reachable_documents USING (doc_id)
GROUP BY doc_id
