SELECT uuid, name, parent_uuid, description, court_uuid, court_name, type_name AS org_type,
    strftime(update_time, '%Y-%m-%d') AS update_time
FROM unit_versions AS raw
QUALIFY delete_flag = 1 AND row_number() OVER (
    PARTITION BY uuid
    ORDER BY raw.update_time DESC, delete_flag IS NOT DISTINCT FROM 1 DESC, name DESC, parent_uuid DESC,
        description DESC, court_uuid DESC, court_name DESC, raw.org_type DESC
) = 1
