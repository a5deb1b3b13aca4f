WITH judged AS (
    SELECT msg_partition, msg_offset,
        CASE
            WHEN coalesce(msg_value, '') = '' THEN 'empty' WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(rowkey, '') = '' THEN 'no_rowkey' WHEN coalesce(outtime, '') = '' THEN 'entry' ELSE 'exit'
        END AS status,
        * EXCLUDE (msg_partition, msg_offset, msg_time, is_object)
    FROM messages
)
SELECT * EXCLUDE (msg_value) FROM judged WHERE status IN ('entry', 'exit')
UNION ALL BY NAME
SELECT msg_partition, msg_offset, status, msg_value AS raw_value FROM judged WHERE status NOT IN ('entry', 'exit')
