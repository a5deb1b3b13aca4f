WITH events AS (
    SELECT courtuuid AS court_uuid, passed_at AS happened, rowkey AS pass_key, nullif(userid, '') AS person FROM passes
    UNION ALL BY NAME
    SELECT courtid AS court_uuid, left_at AS happened, rowkey AS exit_key FROM stays
    UNION ALL BY NAME
    SELECT court_uuid, pay_time AS happened, 1 AS payment, amount FROM payment_pairs
)
SELECT court_uuid, happened::DATE AS activity_day,
    (SELECT first(name ORDER BY update_time DESC, name DESC) FROM base_court WHERE uuid = court_uuid) AS court_name,
    count(DISTINCT pass_key) AS passes, count(DISTINCT person) AS people, count(DISTINCT exit_key) AS car_exits,
    count(payment) AS payments, round(coalesce(sum(amount), 0), 2)::DECIMAL(18, 2) AS payment_money
FROM events
WHERE court_uuid <> '' AND happened IS NOT NULL
GROUP BY court_uuid, activity_day
