SELECT courtid, (row_number() OVER (PARTITION BY courtid ORDER BY sum(debt) DESC, carnum))::INTEGER AS debtor_rank,
    carnum, sum(debt)::DECIMAL(18, 2) AS owed_money, count(*) AS unpaid_stays
FROM (
    SELECT rowkey, courtid, carnum, round(max(due) - max(paid), 2) AS debt FROM stays
    WHERE courtid <> '' AND length(carnum) >= 7 AND due IS NOT NULL AND paid IS NOT NULL GROUP BY ALL
)
WHERE debt > 0
GROUP BY courtid, carnum
QUALIFY debtor_rank <= 10
