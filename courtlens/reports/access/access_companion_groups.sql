WITH RECURSIVE kept AS (
    SELECT DISTINCT userid, courtuuid, devicename, passed_at FROM passes
    WHERE userid <> '' AND courtuuid <> '' AND devicename <> '' AND passed_at IS NOT NULL
),
links AS (
    SELECT a.userid, b.userid AS other
    FROM (SELECT *, passed_at + to_seconds(unnest(range(-5, 6))) AS nearby FROM kept) AS a
    JOIN kept AS b ON a.courtuuid = b.courtuuid AND a.devicename = b.devicename AND a.nearby = b.passed_at
    WHERE a.userid <> b.userid
    GROUP BY ALL HAVING count(DISTINCT least(a.passed_at, b.passed_at)::DATE) >= 3
),
reach AS (
    SELECT userid, userid AS member FROM links
    UNION
    SELECT reach.userid, links.other FROM reach JOIN links ON links.userid = reach.member
)
SELECT *
FROM (SELECT userid, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY userid)
JOIN (SELECT userid, count(*) AS companions FROM links GROUP BY userid) USING (userid)
