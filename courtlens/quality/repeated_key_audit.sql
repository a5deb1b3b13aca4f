WITH all_rows AS (
    SELECT 'ic_card' AS source_table, rowkey, to_json(ic_card) AS fields FROM ic_card
    UNION ALL SELECT 'car_parking', rowkey, to_json(car_parking) FROM car_parking
    UNION ALL SELECT 'device_auth', rowkey, to_json(device_auth) FROM device_auth
    UNION ALL SELECT 'device_access', rowkey, to_json(device_access) FROM device_access
),
repeated AS (
    SELECT source_table, rowkey, count(*) AS row_count, count(DISTINCT fields) AS distinct_rows
    FROM all_rows GROUP BY ALL HAVING count(*) > 1
),
differing AS (
    SELECT source_table, rowkey, name
    FROM (SELECT *, unnest(json_keys(fields)) AS name FROM all_rows SEMI JOIN repeated USING (source_table, rowkey))
    GROUP BY ALL HAVING count(DISTINCT [fields ->> name]) > 1
)
SELECT source_table, rowkey, row_count, distinct_rows,
    coalesce(string_agg(name, ',' ORDER BY name), '') AS differing_columns
FROM repeated LEFT JOIN differing USING (source_table, rowkey)
GROUP BY ALL
