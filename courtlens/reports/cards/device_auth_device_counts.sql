SELECT courtuuid, devices[n] AS device, readers[n] AS subdevice, count(DISTINCT rowkey) AS countnum
FROM (SELECT *, generate_subscripts(devices, 1) AS n FROM grants WHERE accepted)
GROUP BY ALL
