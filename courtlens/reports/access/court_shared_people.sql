WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY courtuuid) AS court_size
    FROM (SELECT DISTINCT courtuuid, userid FROM device_access WHERE userid <> '' AND courtuuid <> '')
)
SELECT a.courtuuid AS court_a, b.courtuuid AS court_b, count(*) AS shared_people, a.court_size AS people_a,
    b.court_size AS people_b, count(*) / (a.court_size + b.court_size - count(*)) AS overlap_share
FROM people AS a JOIN people AS b ON a.userid = b.userid AND a.courtuuid < b.courtuuid
GROUP BY court_a, court_b, people_a, people_b
HAVING count(*) >= 2
