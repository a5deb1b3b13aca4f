SELECT courtuuid, devicename, hour_band AS updatetimelevel, count(DISTINCT rowkey) AS countnum
FROM passes WHERE accepted GROUP BY ALL
