SELECT courtid, clock_hour::VARCHAR AS hour_start, count(*) AS cars,
    count(*) FILTER (WHERE entered_at >= clock_hour) AS entries,
    sum(date_diff('second', greatest(entered_at, clock_hour), least(left_at, clock_hour + INTERVAL 1 HOUR)))::BIGINT
        AS car_seconds
FROM (
    SELECT *, unnest(range(date_trunc('hour', entered_at), left_at, INTERVAL 1 HOUR)) AS clock_hour
    FROM (SELECT DISTINCT rowkey, courtid, entered_at, left_at FROM stays WHERE courtid <> '' AND left_at > entered_at)
)
GROUP BY courtid, clock_hour
