SELECT courtid, left_at::DATE AS out_day, count(*) AS stays,
    round(coalesce(sum(paid), 0), 2)::DECIMAL(18, 2) AS paid_total,
    round(coalesce(sum(due), 0), 2)::DECIMAL(18, 2) AS due_total
FROM (
    FROM stay_messages WHERE rowkey <> '' AND courtid <> '' AND left_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
GROUP BY ALL
