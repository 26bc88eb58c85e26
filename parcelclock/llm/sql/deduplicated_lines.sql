-- Each document without the lines that are 80% similar to an earlier one, by comparing all pairs.
WITH text_lines AS (
    SELECT row_number() OVER (ORDER BY doc_id, number) AS place, *,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) - 1 AS number
        FROM documents
    )
), line_words AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM text_lines
), repeated_lines AS (
    SELECT DISTINCT a.place, true AS removed
    FROM line_words a JOIN line_words b
        ON a.word = b.word AND b.place < a.place AND 5 * a.size >= 4 * b.size AND 5 * b.size >= 4 * a.size
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '')
       END AS text,
       count(line) AS n_lines,
       count(removed) AS n_removed,
       coalesce(list(number::INTEGER ORDER BY number) FILTER (removed), []) AS removed_lines
FROM documents LEFT JOIN text_lines USING (doc_id) LEFT JOIN repeated_lines USING (place)
GROUP BY doc_id
