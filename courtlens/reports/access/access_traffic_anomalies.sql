WITH traffic AS (
    SELECT courtuuid, passed_at::DATE AS access_day, count(DISTINCT rowkey) AS n
    FROM passes WHERE courtuuid <> '' AND passed_at IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT courtuuid, access_day, coalesce(n, 0) AS passes
    FROM (
        SELECT courtuuid, unnest(generate_series(DATE '2020-01-20', DATE '2020-03-15', INTERVAL 1 DAY))::DATE AS access_day
        FROM (SELECT DISTINCT courtuuid FROM traffic)
    )
    LEFT JOIN traffic USING (courtuuid, access_day)
),
compared AS (
    SELECT *, avg(passes) OVER base AS base_mean, stddev_pop(passes) OVER base AS base_deviation
    FROM series
    WINDOW base AS (PARTITION BY courtuuid ORDER BY access_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, (passes - base_mean) / base_deviation AS z_score
FROM compared
WHERE access_day >= DATE '2020-02-03' AND base_deviation > 0 AND round(abs(z_score), 11) > 3
