WITH in_table AS (
    SELECT DISTINCT rowkey, courtid, carnum, outtime, payedmoney FROM stays
    WHERE rowkey <> '' AND left_at >= DATE '2020-02-25'
),
in_topic AS (
    SELECT DISTINCT rowkey, courtid, carnum, outtime, payedmoney FROM stay_messages
    WHERE rowkey <> '' AND left_at >= DATE '2020-02-25'
),
counted AS (
    SELECT rowkey,
        (SELECT count(*) FROM in_table WHERE rowkey = differing.rowkey) AS table_versions,
        (SELECT count(*) FROM in_topic WHERE rowkey = differing.rowkey) AS topic_versions
    FROM (
        SELECT DISTINCT rowkey FROM ((FROM in_table EXCEPT FROM in_topic) UNION (FROM in_topic EXCEPT FROM in_table))
    ) AS differing
)
SELECT rowkey,
    CASE WHEN topic_versions = 0 THEN 'table_only' WHEN table_versions = 0 THEN 'topic_only' ELSE 'different' END
        AS finding,
    table_versions, topic_versions
FROM counted
