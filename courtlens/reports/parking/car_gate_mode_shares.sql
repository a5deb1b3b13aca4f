SELECT courtid, entermodetext, count(DISTINCT rowkey) AS stays,
    count(DISTINCT rowkey) FILTER (WHERE exitmodetext = '车牌识别') AS by_plate,
    count(DISTINCT rowkey) FILTER (WHERE exitmodetext = '刷卡') AS by_card,
    count(DISTINCT rowkey) FILTER (WHERE exitmodetext = '扫码') AS by_code,
    count(DISTINCT rowkey) FILTER (WHERE exitmodetext = '人工放行') AS by_hand,
    count(DISTINCT rowkey) FILTER (WHERE exitmodetext NOT IN ('车牌识别', '刷卡', '扫码', '人工放行')) AS by_other,
    by_hand / count(DISTINCT rowkey) AS hand_share
FROM stays WHERE accepted GROUP BY courtid, entermodetext
