WITH nights AS (
    SELECT (DATE '2020-02-26' + n::INTEGER)::VARCHAR AS night, (DATE '2020-02-25' + n::INTEGER)::VARCHAR AS eve
    FROM range(20) numbers(n)
),
card_rows AS (FROM cards JOIN nights ON accepted AND updatetime BETWEEN eve AND night),
stay_rows AS (FROM stays JOIN nights ON accepted AND outtime BETWEEN eve AND night),
pass_rows AS (FROM passes JOIN nights ON accepted AND updatetime BETWEEN eve AND night),
pair_rows AS (FROM payment_pairs JOIN nights ON pay_time::DATE = eve::DATE),
memberships AS (
    SELECT night, rowkey, 'ic_card_' || unnest(['user', 'status']) AS name,
        [cardtype, courtid, unnest([ownertypetext, cardstatustext])] AS keys
    FROM card_rows
    UNION ALL
    SELECT night, rowkey, 'car_parking_' || unnest(['stoptime', 'intime', 'exitmode', 'parkingtype']),
        [courtid, unnest([length_band, hour_band, exitmodetext, carporttypetext])]
    FROM stay_rows
    UNION ALL
    SELECT night, rowkey, 'car_parking_energy', [courtid, written_day, carnum] FROM stay_rows
    UNION ALL
    SELECT night, rowkey, 'device_access_' || unnest(['usertype', 'devicetype', 'description', 'updatetime']),
        [courtuuid, written_day, unnest([type_name, devicename, description, devicename])]
    FROM pass_rows
),
written AS (
    SELECT night, name || '_result' AS result_table, count(DISTINCT rowkey) AS counted, NULL::DOUBLE AS money
    FROM memberships GROUP BY night, name, keys
    UNION ALL
    SELECT night, 'car_parking_pay_result', NULL, sum(paid) FROM stay_rows GROUP BY night, courtid, written_day
    UNION ALL
    SELECT night, 'payment_times_result', count(*), NULL FROM pair_rows GROUP BY night, court_uuid, fee_code
    UNION ALL
    SELECT night, 'payment_money_result', NULL, try_cast(round(sum(amount), 2) AS DECIMAL(10, 2))
    FROM pair_rows GROUP BY night, court_uuid, fee_code
    UNION ALL
    SELECT night, 'base_court', NULL, NULL FROM base_court JOIN nights ON update_time::DATE = eve::DATE
    UNION ALL
    SELECT night, 'erp_org', NULL, NULL FROM erp_org JOIN nights ON update_time::DATE = eve::DATE WHERE delete_flag = 1
),
result_tables AS (
    SELECT unnest([
        'ic_card_user_result', 'ic_card_status_result', 'car_parking_stoptime_result', 'car_parking_intime_result',
        'car_parking_exitmode_result', 'car_parking_parkingtype_result', 'car_parking_pay_result',
        'car_parking_energy_result', 'device_access_usertype_result', 'device_access_devicetype_result',
        'device_access_description_result', 'device_access_updatetime_result', 'payment_times_result',
        'payment_money_result', 'base_court', 'erp_org'
    ]) AS result_table
)
SELECT night AS run_date, result_table, count(written.night) AS stored_rows, sum(counted)::BIGINT AS count_total,
    sum(money) AS money_total
FROM (FROM nights, result_tables) LEFT JOIN written USING (night, result_table)
GROUP BY ALL
