SELECT source_table, coalesce(nullif(failed, ''), 'none') AS failed_columns, count(*) AS row_count
FROM (
    SELECT 'ic_card' AS source_table, concat_ws(',',
        if(cardstatustext <> '', NULL, 'cardstatustext'), if(cardtype <> '', NULL, 'cardtype'),
        if(courtid <> '', NULL, 'courtid'), if(ownertypetext <> '', NULL, 'ownertypetext'),
        if(owneruuid <> '', NULL, 'owneruuid')) AS failed
    FROM ic_card
    UNION ALL
    SELECT 'car_parking', concat_ws(',',
        if(carnum <> '', NULL, 'carnum'), if(carporttypetext <> '', NULL, 'carporttypetext'),
        if(courtid <> '', NULL, 'courtid'), if(entermodetext <> '', NULL, 'entermodetext'),
        if(exitmodetext <> '', NULL, 'exitmodetext'), if(intime <> '', NULL, 'intime'),
        if(outtime <> '', NULL, 'outtime'), if(payedmoney <> '', NULL, 'payedmoney'),
        if(stoptime <> '', NULL, 'stoptime'))
    FROM car_parking
    UNION ALL
    SELECT 'device_auth', concat_ws(',',
        if(courtuuid <> '', NULL, 'courtuuid'), if(credencetype LIKE '[%', NULL, 'credencetype'),
        if(devicename LIKE '[%', NULL, 'devicename'), if(usertype <> '', NULL, 'usertype'))
    FROM device_auth
    UNION ALL
    SELECT 'device_access', concat_ws(',',
        if(courtuuid <> '', NULL, 'courtuuid'), if(description <> '', NULL, 'description'),
        if(devicename <> '', NULL, 'devicename'), if(updatetime <> '', NULL, 'updatetime'),
        if(userid <> '', NULL, 'userid'), if(usertype <> '', NULL, 'usertype'))
    FROM device_access
)
GROUP BY ALL
