WITH nights AS (SELECT DATE '2020-02-26' + n::INTEGER AS night FROM range(20) AS numbers(n)),
kept AS (
    SELECT night::VARCHAR AS run_date, stays.*
    FROM stays JOIN nights ON outtime BETWEEN (night - 1)::VARCHAR AND night::VARCHAR
    WHERE accepted
)
SELECT run_date, 'car_parking_' || name || '_result' AS result_table, courtid, label, NULL::VARCHAR AS out_day,
    NULL::VARCHAR AS carnum, NULL::VARCHAR AS sublabel, count(DISTINCT rowkey) AS countnum,
    NULL::DOUBLE AS payedmoney_total, NULL::DOUBLE AS consumemoney_total
FROM (
    SELECT run_date, rowkey, courtid, unnest(['stoptime', 'intime', 'exitmode', 'parkingtype']) AS name,
        unnest([length_band, hour_band, exitmodetext, carporttypetext]) AS label
    FROM kept
)
GROUP BY run_date, name, courtid, label
UNION ALL
SELECT run_date, 'car_parking_pay_result', courtid, NULL, written_day, NULL, NULL, NULL,
    sum(paid)::DOUBLE, sum(due)::DOUBLE
FROM kept GROUP BY run_date, courtid, written_day
UNION ALL
SELECT run_date, 'car_parking_energy_result', courtid, energy, written_day, carnum, drive, count(DISTINCT rowkey),
    NULL, NULL
FROM kept GROUP BY run_date, courtid, energy, written_day, carnum, drive
