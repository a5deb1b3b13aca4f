SELECT rowkey, carnum, courtid, intime, outtime, payedmoney, coalesce(outtime, '') <> '' AS is_closed, msg_partition,
    msg_offset
FROM stay_messages
WHERE rowkey <> ''
QUALIFY row_number() OVER (
    PARTITION BY rowkey ORDER BY is_closed DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
