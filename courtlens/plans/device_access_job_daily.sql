SELECT 'device_access_' || name || '_result' AS result_table, courtuuid, written_day AS updatetimeday, label,
    count(DISTINCT rowkey) AS countnum
FROM (
    SELECT rowkey, courtuuid, written_day, unnest(['usertype', 'devicetype', 'description', 'updatetime']) AS name,
        unnest([type_name, devicename, description, devicename]) AS label
    FROM passes
    WHERE accepted AND updatetime BETWEEN '2020-03-01' AND '2020-03-02'
)
GROUP BY ALL
