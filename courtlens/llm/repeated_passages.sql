WITH numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeated AS (SELECT passage, true AS is_repeated FROM windows GROUP BY passage HAVING count(passage) > 1),
judged AS (
    SELECT doc_id, place, word,
        count(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS is_removed
    FROM windows LEFT JOIN repeated USING (passage)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
