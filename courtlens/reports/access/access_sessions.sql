WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(passed_at) OVER walk, passed_at) > 1800, true) AS opens
    FROM (
        SELECT DISTINCT userid, courtuuid, devicename, passed_at FROM passes
        WHERE userid <> '' AND courtuuid <> '' AND devicename <> '' AND passed_at IS NOT NULL
    )
    WINDOW walk AS (PARTITION BY userid, courtuuid ORDER BY passed_at, devicename)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY userid, courtuuid ORDER BY passed_at, devicename) AS trip
    FROM marked
)
SELECT userid, courtuuid, min(passed_at)::VARCHAR AS start_time, max(passed_at)::VARCHAR AS end_time,
    first(devicename ORDER BY passed_at, devicename) AS first_device,
    last(devicename ORDER BY passed_at, devicename) AS last_device,
    count(*) AS passes, count(DISTINCT devicename) AS devices
FROM numbered GROUP BY userid, courtuuid, trip
