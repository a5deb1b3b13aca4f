SELECT cardtype, cardstatustext, courtid, count(DISTINCT rowkey) AS full_count,
    count(DISTINCT (rowkey, saved_at::DATE)) AS daily_sum, count(*) FILTER (WHERE age = 1) AS current_count
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rowkey ORDER BY saved_at DESC, cardstatustext DESC, cardtype DESC, courtid DESC
    ) AS age
    FROM cards WHERE accepted AND saved_at IS NOT NULL
)
GROUP BY ALL
