WITH kept AS (
    SELECT rowkey, carnum, courtid, min(entered_at) AS since, max(left_at) AS till
    FROM stays WHERE courtid <> '' AND length(carnum) >= 7 AND left_at > entered_at GROUP BY ALL
)
SELECT a.carnum, a.courtid AS courtid_a, a.rowkey AS rowkey_a, b.courtid AS courtid_b, b.rowkey AS rowkey_b,
    greatest(a.since, b.since)::VARCHAR AS overlap_start,
    date_diff('second', greatest(a.since, b.since), least(a.till, b.till)) AS overlap_seconds
FROM kept AS a JOIN kept AS b ON a.carnum = b.carnum AND a.courtid < b.courtid AND a.since < b.till AND b.since < a.till
