WITH texts AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT 'doc' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
numbered AS (SELECT kind, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT kind, id, string_agg(word, ' ') OVER ahead AS shingle FROM numbered
    WINDOW ahead AS (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE kind = 'item'),
leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share FROM shingles JOIN items USING (shingle)
    WHERE kind = 'doc' GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    first(item_id ORDER BY share DESC, item_id) AS item_id, max(share) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
