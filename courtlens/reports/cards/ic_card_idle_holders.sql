WITH latest AS (
    FROM cards WHERE saved_at < DATE '2020-03-16'
    QUALIFY row_number() OVER (
        PARTITION BY rowkey ORDER BY saved_at DESC, cardstatustext DESC, owneruuid DESC, courtid DESC
    ) = 1
)
SELECT latest.rowkey, owneruuid, courtid, max(passes.updatetime) AS last_pass
FROM latest LEFT JOIN passes ON userid = owneruuid AND courtuuid = courtid AND passed_at < DATE '2020-03-16'
WHERE cardstatustext = '正常' AND owneruuid <> '' AND courtid <> ''
GROUP BY ALL
HAVING last_pass IS NULL OR last_pass < '2020-02-15'
