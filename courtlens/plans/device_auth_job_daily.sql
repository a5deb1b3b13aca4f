WITH kept AS (SELECT * FROM grants WHERE accepted AND updatetime BETWEEN '2020-03-01' AND '2020-03-02')
SELECT 'device_auth_usertype_result' AS result_table, courtuuid, type_name AS usertype, NULL::VARCHAR AS devicename,
    credencetype, count(DISTINCT rowkey) AS countnum
FROM kept GROUP BY courtuuid, type_name, credencetype
UNION ALL
SELECT 'device_auth_devicetype_result', courtuuid, NULL, devicename, NULL, count(DISTINCT rowkey)
FROM kept GROUP BY courtuuid, devicename
UNION ALL
SELECT 'device_auth_credencetype_result', courtuuid, NULL, NULL, credencetype, count(DISTINCT rowkey)
FROM kept GROUP BY courtuuid, credencetype
