WITH RECURSIVE presence AS (
    SELECT DISTINCT userid, courtuuid, devicename, time_bucket(INTERVAL 10 MINUTE, passed_at) AS slot FROM passes
    WHERE userid <> '' AND courtuuid <> '' AND devicename <> '' AND passed_at IS NOT NULL
),
meetings AS (
    SELECT a.userid AS giver, b.userid AS taker, slot
    FROM presence AS a JOIN presence AS b USING (courtuuid, devicename, slot)
    WHERE a.userid <> b.userid
),
chains AS (
    SELECT userid, 0 AS hops, min(slot) AS slot FROM presence
    WHERE devicename = '会所门禁' AND slot < DATE '2020-02-03' GROUP BY userid
    UNION
    SELECT taker, hops + 1, meetings.slot
    FROM chains JOIN meetings ON giver = userid AND meetings.slot > chains.slot
    WHERE hops < 4
)
SELECT userid, min(hops) AS hops, min(slot)::VARCHAR AS first_contact
FROM chains GROUP BY userid HAVING min(hops) > 0
