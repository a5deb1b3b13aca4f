SELECT courtid, carporttypetext, len(lengths) AS stays, list_avg(lengths) AS mean_seconds,
    lengths[(len(lengths) * 50 + 99) // 100] AS p50_seconds,
    lengths[(len(lengths) * 90 + 99) // 100] AS p90_seconds,
    lengths[(len(lengths) * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT courtid, carporttypetext, list_sort(list(date_diff('second', entered_at, left_at))) AS lengths
    FROM (
        SELECT DISTINCT rowkey, courtid, carporttypetext, entered_at, left_at FROM stays
        WHERE courtid <> '' AND carporttypetext <> '' AND left_at > entered_at
    )
    GROUP BY ALL
)
