WITH delays AS (
    SELECT courtid, date_diff('microsecond', left_at, min(msg_time)) // 1000000 AS seconds
    FROM stay_messages
    WHERE rowkey <> '' AND courtid <> '' AND left_at IS NOT NULL
    GROUP BY courtid, rowkey, left_at
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY courtid ORDER BY seconds) AS reached,
        count(*) OVER (PARTITION BY courtid) AS total
    FROM delays
)
SELECT courtid, count(*) AS exits, avg(seconds) AS mean_seconds,
    min(seconds) FILTER (WHERE 100 * reached >= 50 * total) AS p50_seconds,
    min(seconds) FILTER (WHERE 100 * reached >= 95 * total) AS p95_seconds,
    min(seconds) FILTER (WHERE 100 * reached >= 99 * total) AS p99_seconds
FROM ranked GROUP BY courtid
