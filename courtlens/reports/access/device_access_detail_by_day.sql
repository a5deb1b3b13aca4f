SELECT rowkey, courtuuid, userid, type_name AS usertype, devicename, updatetime, hour_band AS updatetimelevel,
    description,
    if(length(written_day) = 10 AND try_cast(written_day AS DATE)::VARCHAR = written_day, written_day, 'unknown')
        AS store_day
FROM (SELECT DISTINCT * FROM passes WHERE accepted)
