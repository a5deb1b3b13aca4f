SELECT strftime(pay_time, '%Y-%m-%d') AS pay_date, court_uuid, fee_name AS payment_type, count(*) AS total_times,
    round(sum(amount), 2)::DECIMAL(18, 2) AS total_money
FROM payment_pairs GROUP BY ALL
