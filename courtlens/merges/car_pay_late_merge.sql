WITH changes AS (
    SELECT rowkey, courtid, left_at, paid FROM stay_messages
    WHERE rowkey <> '' AND outtime <> ''
    QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT courtid, left_at::DATE AS out_day, count(DISTINCT rowkey) AS stays,
    round(coalesce(sum(paid), 0), 2)::DECIMAL(18, 2) AS paid_total
FROM (
    SELECT * FROM changes
    UNION ALL
    SELECT rowkey, courtid, left_at, paid FROM stays ANTI JOIN changes USING (rowkey)
)
WHERE courtid <> '' AND left_at IS NOT NULL
GROUP BY ALL
