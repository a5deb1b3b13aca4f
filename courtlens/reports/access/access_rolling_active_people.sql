WITH visits AS (
    SELECT DISTINCT courtuuid, userid, passed_at::DATE AS visit_day
    FROM passes WHERE userid <> '' AND courtuuid <> '' AND passed_at IS NOT NULL
)
SELECT courtuuid, access_day,
    count(DISTINCT userid) FILTER (WHERE visit_day = access_day) AS people_1d,
    count(DISTINCT userid) FILTER (WHERE visit_day >= access_day - 6) AS people_7d,
    count(DISTINCT userid) AS people_28d
FROM (SELECT DISTINCT courtuuid, visit_day AS access_day FROM visits) JOIN visits USING (courtuuid)
WHERE visit_day BETWEEN access_day - 27 AND access_day
GROUP BY courtuuid, access_day
