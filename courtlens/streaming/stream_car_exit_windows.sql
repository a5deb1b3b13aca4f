SELECT courtid, window_start::VARCHAR AS window_start, count(DISTINCT (rowkey, left_at)) AS exits
FROM (
    SELECT rowkey, courtid, left_at,
        time_bucket(INTERVAL 15 MINUTE, left_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM stay_messages WHERE rowkey <> '' AND courtid <> '' AND msg_time <= left_at + INTERVAL 2 HOUR
)
GROUP BY ALL
