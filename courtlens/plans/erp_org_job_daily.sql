SELECT uuid, name, parent_uuid, description, court_uuid, court_name, type_name AS org_type,
    strftime(update_time, '%Y-%m-%d') AS update_time
FROM unit_versions
WHERE delete_flag = 1 AND update_time::DATE = DATE '2020-03-01'
