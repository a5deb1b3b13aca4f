WITH granted AS (
    SELECT courtuuid, credential, count(DISTINCT rowkey) AS n
    FROM (SELECT courtuuid, rowkey, unnest(credentials) AS credential FROM grants)
    GROUP BY ALL
),
used AS (
    SELECT courtuuid, replace(replace(description, '开门', ''), '刷卡', '卡片') AS credential, count(DISTINCT rowkey) AS n
    FROM device_access
    WHERE regexp_full_match(description, '(刷卡|指纹|人脸|二维码|蓝牙|密码|NFC)开门')
    GROUP BY ALL
)
SELECT courtuuid, credential, coalesce(granted.n, 0) AS grant_count, coalesce(used.n, 0) AS pass_count,
    pass_count / granted.n AS passes_per_grant
FROM granted FULL JOIN used USING (courtuuid, credential)
WHERE courtuuid <> '' AND credential NOT IN ('车牌', '其他')
