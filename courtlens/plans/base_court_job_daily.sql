SELECT uuid, name, standard_province AS province, city, district, strftime(update_time, '%Y-%m-%d') AS update_time
FROM court_versions WHERE update_time::DATE = DATE '2020-03-01'
