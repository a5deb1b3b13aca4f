WITH takings AS (
    SELECT courtid AS court_uuid, left_at::DATE AS fee_day, max(paid) AS at_gate, 0 AS in_app
    FROM stays WHERE paid IS NOT NULL GROUP BY courtid, fee_day, rowkey
    UNION ALL
    SELECT court_uuid, pay_time::DATE, 0, amount
    FROM (SELECT DISTINCT * FROM records WHERE amount IS NOT NULL)
    JOIN (SELECT DISTINCT out_trade_no, court_uuid FROM payment_order WHERE payment_type IN (4, 6)) USING (out_trade_no)
)
SELECT court_uuid, fee_day, round(sum(at_gate), 2)::DECIMAL(18, 2) AS gate_money,
    round(sum(in_app), 2)::DECIMAL(18, 2) AS app_money, (gate_money - app_money)::DECIMAL(18, 2) AS gap_money
FROM takings
WHERE court_uuid <> '' AND fee_day IS NOT NULL
GROUP BY court_uuid, fee_day
