WITH judged AS (
    SELECT courtid,
        coalesce(try_cast(regexp_extract(stoptime, '([0-9]{1,6})天', 1) AS BIGINT), 0) * 1440
            + coalesce(try_cast(regexp_extract(stoptime, '([0-9]{1,6})小时', 1) AS BIGINT), 0) * 60
            + coalesce(try_cast(regexp_extract(stoptime, '([0-9]{1,6})分', 1) AS BIGINT), 0)
            - date_diff('second', entered_at, left_at) // 60 AS off_by,
        CASE
            WHEN entered_at IS NULL OR left_at IS NULL THEN 'bad_time'
            WHEN left_at < entered_at THEN 'negative'
            WHEN coalesce(stoptime, '') = ''
                OR NOT regexp_full_match(stoptime, '([0-9]{1,6}天)?([0-9]{1,6}小时)?([0-9]{1,6}分钟?)?') THEN 'bad_text'
            WHEN abs(off_by) > 1 THEN 'mismatch'
            ELSE 'ok'
        END AS verdict
    FROM (SELECT DISTINCT rowkey, courtid, stoptime, intime, outtime, entered_at, left_at FROM stays)
)
SELECT courtid, verdict, count(*) AS stays,
    sum(off_by) FILTER (WHERE verdict IN ('mismatch', 'ok'))::BIGINT AS minutes_off
FROM judged GROUP BY ALL
