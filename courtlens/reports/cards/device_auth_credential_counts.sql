SELECT courtuuid, credential, count(DISTINCT rowkey) AS countnum
FROM (SELECT courtuuid, rowkey, unnest(credentials) AS credential FROM grants WHERE accepted)
GROUP BY ALL
