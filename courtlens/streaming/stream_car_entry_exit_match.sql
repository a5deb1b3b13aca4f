SELECT rowkey, entered::VARCHAR AS entry_time, exited::VARCHAR AS exit_time,
    date_diff('second', entered, exited) AS stay_seconds,
    CASE
        WHEN exited IS NULL THEN 'entry_only' WHEN entered IS NULL THEN 'exit_only'
        WHEN stay_seconds BETWEEN 0 AND 86400 THEN 'matched' WHEN stay_seconds > 0 THEN 'overlong' ELSE 'negative'
    END AS status
FROM (
    SELECT rowkey, min(entered_at) FILTER (WHERE coalesce(outtime, '') = '') AS entered, min(left_at) AS exited
    FROM stay_messages WHERE rowkey <> '' GROUP BY rowkey
)
WHERE entered IS NOT NULL OR exited IS NOT NULL
