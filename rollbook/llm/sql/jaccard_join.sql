WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sized AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY 1
), overlapping AS (
    SELECT a.doc_id AS i, b.doc_id AS j, count(*) AS shared
    FROM shingled a JOIN shingled b USING (shingle) GROUP BY 1, 2
), linked AS (
    SELECT i, j, shared = a.size AND shared = b.size AS equal
    FROM overlapping JOIN sized a ON a.doc_id = i JOIN sized b ON b.doc_id = j
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sized
    UNION SELECT doc_id, j FROM reachable JOIN linked ON i = other
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
       coalesce((SELECT min(j) FROM linked WHERE i = s.doc_id AND equal), doc_id) AS set_id
FROM sized s
