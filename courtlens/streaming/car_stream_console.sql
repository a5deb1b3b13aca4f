SELECT msg_partition, count(*) AS messages, count(*) - count(msg_key) AS null_keys,
    count(*) - count(msg_value) AS null_values, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM car_stream GROUP BY msg_partition
