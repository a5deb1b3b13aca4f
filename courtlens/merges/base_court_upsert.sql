SELECT uuid, name, standard_province AS province, city, district, strftime(update_time, '%Y-%m-%d') AS update_time
FROM court_versions AS raw
QUALIFY row_number() OVER (
    PARTITION BY uuid ORDER BY raw.update_time DESC, name DESC, raw.province DESC, city DESC, district DESC
) = 1
