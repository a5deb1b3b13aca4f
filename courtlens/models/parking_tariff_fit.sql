SELECT courtid, count(*) AS stays, regr_intercept(fee, parked) AS base_fee, regr_slope(fee, parked) AS hourly_fee,
    regr_r2(fee, parked) AS r_squared
FROM (
    SELECT DISTINCT rowkey, courtid, intime, outtime, consumemoney, due::DOUBLE AS fee,
        date_diff('second', entered_at, left_at) / 3600 AS parked
    FROM stays WHERE carporttypetext = '临时车' AND courtid <> '' AND left_at > entered_at AND due > 0
)
GROUP BY courtid
HAVING count(*) >= 5 AND count(DISTINCT parked) > 1 AND count(DISTINCT fee) > 1
