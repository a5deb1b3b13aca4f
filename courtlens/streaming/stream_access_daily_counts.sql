SELECT courtuuid, written_day AS updatetimeday, type_name AS usertype, count(DISTINCT rowkey) AS countnum
FROM passes WHERE accepted GROUP BY ALL
