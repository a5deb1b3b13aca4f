WITH kept AS (SELECT DISTINCT rowkey, courtid, entered_at, left_at FROM stays WHERE courtid <> '' AND left_at > entered_at),
instants AS (
    SELECT courtid, entered_at AS instant FROM kept
    UNION
    SELECT courtid, unnest(range(entered_at::DATE::TIMESTAMP, left_at, INTERVAL 1 DAY)) FROM kept
),
counted AS (
    SELECT instants.courtid, instant, count(rowkey) AS cars
    FROM instants LEFT JOIN kept ON kept.courtid = instants.courtid AND entered_at <= instant AND instant < left_at
    GROUP BY ALL
)
SELECT courtid, instant::DATE AS parking_day, first(cars ORDER BY instant) AS cars_at_midnight, max(cars) AS peak_cars,
    first(instant ORDER BY cars DESC, instant)::VARCHAR AS peak_time
FROM counted GROUP BY courtid, parking_day
