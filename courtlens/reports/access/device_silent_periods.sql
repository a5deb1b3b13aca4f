WITH kept AS (
    SELECT DISTINCT rowkey, courtuuid, devicename, passed_at FROM passes
    WHERE courtuuid <> '' AND devicename <> '' AND passed_at IS NOT NULL
),
gaps AS (
    SELECT courtuuid, devicename, passed_at AS resumed,
        lag(passed_at) OVER (PARTITION BY courtuuid, devicename ORDER BY passed_at) AS ceased
    FROM kept QUALIFY date_diff('second', ceased, resumed) >= 86400
)
SELECT gaps.courtuuid, gaps.devicename, ceased::VARCHAR AS silent_from, resumed::VARCHAR AS silent_to,
    date_diff('second', ceased, resumed) AS silent_seconds, count(*) AS court_passes
FROM gaps JOIN kept ON kept.courtuuid = gaps.courtuuid AND passed_at > ceased AND passed_at < resumed
GROUP BY ALL
