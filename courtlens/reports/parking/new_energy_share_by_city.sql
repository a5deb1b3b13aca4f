WITH cities AS (
    SELECT uuid, first(city ORDER BY update_time DESC, city DESC) AS latest_city FROM base_court GROUP BY uuid
)
SELECT coalesce(nullif(latest_city, ''), '其他') AS city, date_trunc('week', left_at)::DATE AS week_start,
    count(DISTINCT carnum) AS plates,
    count(DISTINCT carnum) FILTER (WHERE energy = '新能源') AS new_energy_plates,
    count(DISTINCT carnum) FILTER (WHERE drive = '纯电动') AS battery_plates,
    count(DISTINCT carnum) FILTER (WHERE drive = '混合动力') AS hybrid_plates,
    new_energy_plates / plates AS new_energy_share
FROM stays LEFT JOIN cities ON uuid = courtid
WHERE length(carnum) >= 7 AND left_at IS NOT NULL
GROUP BY city, week_start
