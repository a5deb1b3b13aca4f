WITH states AS (
    SELECT owneruuid, courtid, cardstatustext, saved_at,
        lead(saved_at, 1, 'infinity'::TIMESTAMP) OVER (
            PARTITION BY rowkey ORDER BY saved_at, cardstatustext, owneruuid, courtid
        ) AS replaced_at
    FROM cards WHERE saved_at IS NOT NULL AND owneruuid <> '' AND courtid <> '' AND cardstatustext <> ''
)
SELECT rowkey, userid, courtuuid, passed_at::VARCHAR AS updatetime, count(*) AS cards_held,
    max(saved_at)::VARCHAR AS last_change
FROM (SELECT DISTINCT rowkey, userid, courtuuid, passed_at FROM passes WHERE description = '刷卡开门')
JOIN states ON owneruuid = userid AND courtid = courtuuid AND saved_at <= passed_at AND passed_at < replaced_at
GROUP BY ALL
HAVING NOT bool_or(cardstatustext = '正常')
