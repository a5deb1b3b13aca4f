WITH
-- The source tables with their text parsed and labelled; the jobs' SQL files build on these views.
-- A time is well formed if it has 19 characters and reads back unchanged.

cards AS (
    SELECT *,
        CASE WHEN length(updatetime) = 19 AND try_cast(updatetime AS TIMESTAMP)::VARCHAR = updatetime
            THEN updatetime::TIMESTAMP END AS saved_at,
        cardtype <> '' AND owneruuid <> '' AND ownertypetext <> '' AND courtid <> '' AND cardstatustext <> '' AS accepted
    FROM ic_card
),

door_rows AS NOT MATERIALIZED (
    SELECT *,
        try_cast(regexp_extract(usertype, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS type_code,
        CASE
            WHEN type_code BETWEEN 1 AND 7 THEN ['业主', '家属', '租客', '访客', '物业', '快递', '外卖'][type_code]
            WHEN type_code IS NOT NULL THEN '其他'
        END AS type_name
    FROM (SELECT *, true AS is_pass FROM device_access UNION ALL BY NAME SELECT *, false AS is_pass FROM device_auth)
),

passes AS (
    SELECT rowkey, courtuuid, userid, usertype, devicename, updatetime, description, type_name,
        CASE WHEN length(updatetime) = 19 AND try_cast(updatetime AS TIMESTAMP)::VARCHAR = updatetime
            THEN updatetime::TIMESTAMP END AS passed_at,
        CASE WHEN regexp_full_match(updatetime, ' +') THEN '其他' ELSE split_part(updatetime, ' ', 1) END AS written_day,
        try_cast(regexp_extract(split_part(split_part(updatetime, ' ', 2), ':', 1), '^[+-]?[0-9]+$') AS INTEGER) AS hh,
        CASE
            WHEN hh < 0 THEN '其他' WHEN hh < 8 THEN '0-08点' WHEN hh < 10 THEN '8-10点' WHEN hh < 12 THEN '10-12点'
            WHEN hh < 14 THEN '12-14点' WHEN hh < 18 THEN '14-18点' WHEN hh < 22 THEN '18-22点'
            WHEN hh < 24 THEN '22-24点' ELSE '其他'
        END AS hour_band,
        courtuuid <> '' AND userid <> '' AND usertype <> '' AND devicename <> '' AND updatetime <> ''
            AND description <> '' AS accepted
    FROM door_rows
    WHERE is_pass
),

grants AS (
    SELECT rowkey, usertype, devicename, subdevicename, credencetype, courtuuid, updatetime, type_name,
        CASE WHEN try(json_type(credencetype) = 'ARRAY'
                AND list_has_all(['BIGINT', 'UBIGINT'], json_type(credencetype, '$[*]')))
            THEN list_transform(credencetype ->> '$[*]', lambda code: CASE code
                WHEN '2' THEN '卡片' WHEN '3' THEN '卡片' WHEN '5' THEN '车牌' WHEN '6' THEN '指纹' WHEN '7' THEN '人脸'
                WHEN '8' THEN '二维码' WHEN '9' THEN '蓝牙' WHEN '10' THEN '密码' WHEN '12' THEN 'NFC' ELSE '其他' END)
        END AS credentials,
        CASE WHEN try(json_type(devicename) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(devicename, '$[*]')))
            THEN devicename ->> '$[*]' END AS devices,
        CASE WHEN try(json_type(subdevicename) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(subdevicename, '$[*]')))
            THEN subdevicename ->> '$[*]' END AS readers,
        usertype <> '' AND courtuuid <> '' AND devicename LIKE '[%' AND credencetype LIKE '[%' AS accepted
    FROM door_rows
    WHERE NOT is_pass
),

messages AS (
    SELECT msg_offset, msg_partition, msg_time, msg_value, body IS NOT NULL AS is_object,
        body ->> 'rowkey' AS rowkey, body ->> 'carnum' AS carnum, body ->> 'stoptime' AS stoptime,
        body ->> 'intime' AS intime, body ->> 'outtime' AS outtime, body ->> 'courtid' AS courtid,
        body ->> 'entermodetext' AS entermodetext, body ->> 'exitmodetext' AS exitmodetext,
        body ->> 'carporttypetext' AS carporttypetext, body ->> 'consumemoney' AS consumemoney,
        body ->> 'payedmoney' AS payedmoney
    FROM (SELECT *, CASE WHEN try(json_type(msg_value)) = 'OBJECT' THEN msg_value END AS body FROM car_stream)
),

parking_rows AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN length(intime) = 19 AND try_cast(intime AS TIMESTAMP)::VARCHAR = intime
            THEN intime::TIMESTAMP END AS entered_at,
        CASE WHEN length(outtime) = 19 AND try_cast(outtime AS TIMESTAMP)::VARCHAR = outtime
            THEN outtime::TIMESTAMP END AS left_at,
        CASE WHEN regexp_full_match(consumemoney, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN try_cast(consumemoney AS DECIMAL(32, 10)) END AS due,
        CASE WHEN regexp_full_match(payedmoney, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN try_cast(payedmoney AS DECIMAL(32, 10)) END AS paid,
        CASE WHEN regexp_full_match(outtime, ' +') THEN '其他' ELSE split_part(outtime, ' ', 1) END AS written_day,
        try_cast(regexp_extract(split_part(stoptime, '小时', 1), '^[+-]?[0-9]+$') AS INTEGER) AS whole_hours,
        CASE
            WHEN contains(stoptime, '天') THEN '24小时以上' WHEN NOT contains(stoptime, '小时') THEN '1小时内'
            WHEN whole_hours < 1 THEN '其他' WHEN whole_hours < 2 THEN '1-2小时' WHEN whole_hours < 4 THEN '2-4小时'
            WHEN whole_hours < 12 THEN '4-12小时' WHEN whole_hours < 24 THEN '12-24小时' ELSE '其他'
        END AS length_band,
        try_cast(regexp_extract(split_part(split_part(intime, ' ', 2), ':', 1), '^[+-]?[0-9]+$') AS INTEGER) AS hh,
        CASE
            WHEN hh < 0 THEN '其他' WHEN hh < 8 THEN '0-08点' WHEN hh < 10 THEN '08-10点' WHEN hh < 12 THEN '10-12点'
            WHEN hh < 14 THEN '12-14点' WHEN hh < 18 THEN '14-18点' WHEN hh < 22 THEN '18-22点'
            WHEN hh < 24 THEN '22-24点' ELSE '其他'
        END AS hour_band,
        CASE WHEN length(carnum) > 7 THEN '新能源' ELSE '非新能源' END AS energy,
        CASE
            WHEN length(carnum) <= 7 THEN '非新能源' WHEN carnum[3] = 'D' THEN '纯电动'
            WHEN carnum[3] = 'F' THEN '混合动力' ELSE '其他'
        END AS drive,
        carnum <> '' AND stoptime <> '' AND intime <> '' AND outtime <> '' AND courtid <> '' AND entermodetext <> ''
            AND exitmodetext <> '' AND carporttypetext <> '' AND payedmoney <> '' AS accepted
    FROM (
        SELECT *, true AS from_table FROM car_parking
        UNION ALL BY NAME
        SELECT *, false AS from_table FROM messages WHERE is_object
    )
),

stays AS (SELECT * FROM parking_rows WHERE from_table),

stay_messages AS (SELECT * FROM parking_rows WHERE NOT from_table),

records AS (
    SELECT *,
        CASE WHEN regexp_full_match(total_amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN try_cast(total_amount AS DECIMAL(32, 10)) END AS amount
    FROM payment_record
),

payment_pairs AS (
    SELECT out_trade_no, pay_time, amount, court_uuid, payment_type AS fee_code,
        CASE
            WHEN payment_type BETWEEN 1 AND 6
                THEN ['月保停车', '固定车位', '物业缴费', '临时停车', '预缴', '临时停车'][payment_type]
            WHEN payment_type IS NOT NULL THEN '其他'
        END AS fee_name
    FROM records JOIN payment_order USING (out_trade_no)
),

court_versions AS (
    SELECT *,
        CASE
            WHEN province IS NULL OR regexp_full_match(province, '[\x00-\x20]*') THEN '其他'
            WHEN province = '深圳' THEN '广东省'
            WHEN province LIKE '%北京%' THEN '北京市'
            WHEN province LIKE '%上海%' THEN '上海市'
            WHEN province LIKE '%天津%' THEN '天津市'
            WHEN province LIKE '%重庆%' THEN '重庆市'
            WHEN province LIKE '%内蒙古%' THEN '内蒙古自治区'
            WHEN province LIKE '%新疆%' THEN '新疆维吾尔自治区'
            WHEN province LIKE '%广西%' THEN '广西壮族自治区'
            WHEN province LIKE '%宁夏%' THEN '宁夏回族自治区'
            WHEN province LIKE '%西藏%' THEN '西藏自治区'
            WHEN right(province, 1) IN ('区', '省', '市') THEN province
            ELSE province || '省'
        END AS standard_province
    FROM base_court
),

unit_versions AS (
    SELECT *, CASE org_type WHEN '1' THEN '集团' WHEN '2' THEN '分公司' WHEN '3' THEN '项目' ELSE '其他' END AS type_name
    FROM erp_org
)

