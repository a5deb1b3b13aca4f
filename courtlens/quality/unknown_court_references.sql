SELECT source_table, court_value, count(*) AS row_count,
    (
        SELECT min(uuid) FROM base_court
        WHERE translate(trim(uuid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(court_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS suggested_uuid
FROM (
    SELECT 'ic_card' AS source_table, courtid AS court_value FROM ic_card
    UNION ALL SELECT 'car_parking', courtid FROM car_parking
    UNION ALL SELECT 'device_auth', courtuuid FROM device_auth
    UNION ALL SELECT 'device_access', courtuuid FROM device_access
    UNION ALL SELECT 'payment_order', court_uuid FROM payment_order
)
WHERE NOT EXISTS (SELECT 1 FROM base_court WHERE uuid = court_value)
GROUP BY source_table, court_value
