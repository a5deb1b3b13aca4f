WITH kept AS (SELECT * FROM stays WHERE accepted AND outtime BETWEEN '2020-03-01' AND '2020-03-02')
SELECT 'car_parking_' || name || '_result' AS result_table, courtid, label, NULL::VARCHAR AS out_day,
    NULL::VARCHAR AS carnum, NULL::VARCHAR AS sublabel, count(DISTINCT rowkey) AS countnum,
    NULL::DOUBLE AS payedmoney_total, NULL::DOUBLE AS consumemoney_total
FROM (
    SELECT rowkey, courtid, unnest(['stoptime', 'intime', 'exitmode', 'parkingtype']) AS name,
        unnest([length_band, hour_band, exitmodetext, carporttypetext]) AS label
    FROM kept
)
GROUP BY name, courtid, label
UNION ALL
SELECT 'car_parking_pay_result', courtid, NULL, written_day, NULL, NULL, NULL, sum(paid)::DOUBLE, sum(due)::DOUBLE
FROM kept GROUP BY courtid, written_day
UNION ALL
SELECT 'car_parking_energy_result', courtid, energy, written_day, carnum, drive, count(DISTINCT rowkey), NULL, NULL
FROM kept GROUP BY courtid, energy, written_day, carnum, drive
