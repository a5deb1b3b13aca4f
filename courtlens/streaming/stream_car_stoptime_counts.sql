SELECT courtid, length_band AS stoptimelevel,
    (SELECT first(name ORDER BY update_time DESC, name DESC) FROM base_court WHERE uuid = courtid) AS court_name,
    count(DISTINCT rowkey) AS countnum
FROM stay_messages WHERE accepted AND rowkey <> '' GROUP BY courtid, length_band
