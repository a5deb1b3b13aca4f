SELECT courtid, count(*) AS underpaid_stays, count(*) FILTER (WHERE remaining <= 0) AS settled_stays,
    sum(shortfall)::DECIMAL(18, 2) AS short_money,
    sum(shortfall - greatest(remaining, 0))::DECIMAL(18, 2) AS recovered_money,
    recovered_money::DOUBLE / short_money::DOUBLE AS recovered_share
FROM (
    SELECT courtid, round(max(due) - min(paid), 2) AS shortfall, round(max(due) - max(paid), 2) AS remaining
    FROM stays
    WHERE courtid <> '' AND due > 0 AND paid IS NOT NULL
    GROUP BY courtid, rowkey
)
WHERE shortfall > 0
GROUP BY courtid
