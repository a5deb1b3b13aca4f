SELECT out_trade_no,
    CASE
        WHEN paid.n IS NULL THEN 'unpaid' WHEN ordered.n IS NULL THEN 'no_order' WHEN ordered.n > 1 THEN 'multiplied'
        ELSE 'several_payments'
    END AS finding,
    coalesce(paid.n, 0) AS record_rows, coalesce(ordered.n, 0) AS order_rows,
    round(coalesce(paid.money, 0), 2)::DECIMAL(18, 2) AS recorded_money,
    (recorded_money * order_rows)::DECIMAL(18, 2) AS reported_money
FROM (SELECT out_trade_no, count(*) AS n, sum(amount) AS money FROM records GROUP BY ALL) AS paid
FULL JOIN (SELECT out_trade_no, count(*) AS n FROM payment_order GROUP BY ALL) AS ordered USING (out_trade_no)
WHERE out_trade_no IS NOT NULL AND NOT (record_rows = 1 AND order_rows = 1)
