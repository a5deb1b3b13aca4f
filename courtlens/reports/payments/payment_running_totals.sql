WITH daily AS (
    SELECT court_uuid, pay_time::DATE AS paid_on, round(sum(amount), 2) AS money FROM payment_pairs
    WHERE pay_time IS NOT NULL AND court_uuid <> '' AND amount IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT court_uuid, unnest(generate_series(min(paid_on), max(paid_on), INTERVAL 1 DAY))::DATE AS pay_day
    FROM daily GROUP BY court_uuid
)
SELECT court_uuid, pay_day,
    sum(if(paid_on = pay_day, money, 0))::DECIMAL(18, 2) AS day_money,
    sum(if(paid_on BETWEEN pay_day - 6 AND pay_day, money, 0))::DECIMAL(18, 2) AS week_money,
    sum(if(paid_on BETWEEN date_trunc('month', pay_day) AND pay_day, money, 0))::DECIMAL(18, 2) AS month_money
FROM calendar JOIN daily USING (court_uuid)
GROUP BY court_uuid, pay_day
