SELECT source_table, regexp_replace(written, '[0-9]', '9', 'g') AS time_shape,
    CASE
        WHEN written IS NULL OR written < '0001-01-01' OR written > '9999-12-31' THEN 'never'
        WHEN try_cast(written[:10] AS DATE)::VARCHAR = written THEN 'twice'
        WHEN try_cast(written[:10] AS DATE)::VARCHAR = written[:10] THEN 'once'
        ELSE 'astray'
    END AS loaded,
    count(*) AS row_count
FROM (
    SELECT 'ic_card' AS source_table, updatetime AS written FROM cards WHERE accepted
    UNION ALL SELECT 'car_parking', outtime FROM stays WHERE accepted
    UNION ALL SELECT 'device_auth', updatetime FROM grants WHERE accepted
    UNION ALL SELECT 'device_access', updatetime FROM passes WHERE accepted
)
GROUP BY ALL
