WITH totals AS (
    SELECT strftime(pay_time, '%Y-%m-%d') AS pay_date, court_uuid, fee_code, fee_name, count(*) AS pairs,
        try_cast(round(sum(amount), 2) AS DECIMAL(10, 2)) AS money
    FROM payment_pairs WHERE pay_time::DATE = DATE '2020-03-01'
    GROUP BY ALL
)
SELECT 'payment_times_result' AS result_table, pay_date, court_uuid, fee_name AS payment_type, pairs AS total_times,
    NULL::DECIMAL(10, 2) AS total_money
FROM totals
UNION ALL
SELECT 'payment_money_result', pay_date, court_uuid, fee_name, NULL, money FROM totals
