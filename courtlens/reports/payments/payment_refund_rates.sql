WITH trade_totals AS (
    SELECT out_trade_no, sum(greatest(amount, 0)) AS paid, sum(greatest(-amount, 0)) AS refunded
    FROM (SELECT DISTINCT * FROM records WHERE amount IS NOT NULL)
    GROUP BY out_trade_no
)
SELECT court_uuid, fee_name AS payment_type, count(*) AS trades,
    count(*) FILTER (WHERE refunded > 0) AS refunded_trades, count(*) FILTER (WHERE refunded > paid) AS over_refunded,
    round(sum(paid), 2)::DECIMAL(18, 2) AS paid_money, round(sum(refunded), 2)::DECIMAL(18, 2) AS refunded_money,
    refunded_money::DOUBLE / nullif(paid_money::DOUBLE, 0) AS refund_share
FROM trade_totals
JOIN (SELECT DISTINCT out_trade_no, court_uuid, fee_name FROM payment_pairs WHERE court_uuid <> '') USING (out_trade_no)
GROUP BY court_uuid, fee_name
