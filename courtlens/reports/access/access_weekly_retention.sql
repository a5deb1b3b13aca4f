WITH seen AS (
    SELECT courtuuid, userid, date_trunc('week', passed_at)::DATE AS monday,
        min(date_trunc('week', passed_at)::DATE) OVER (PARTITION BY courtuuid, userid) AS cohort_week
    FROM passes WHERE userid <> '' AND courtuuid <> '' AND passed_at IS NOT NULL
)
SELECT courtuuid, cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT userid) AS active_people, cohort_people, active_people / cohort_people AS retention
FROM seen
JOIN (SELECT courtuuid, cohort_week, count(DISTINCT userid) AS cohort_people FROM seen GROUP BY ALL)
    USING (courtuuid, cohort_week)
GROUP BY courtuuid, cohort_week, monday, cohort_people
