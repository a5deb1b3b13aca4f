WITH addresses AS (
    FROM court_versions
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY update_time DESC, province DESC, city DESC) = 1
),
located AS (
    SELECT strftime(pay_time, '%Y-%m') AS pay_month, coalesce(standard_province, '其他') AS province,
        coalesce(nullif(city, ''), '其他') AS city, amount
    FROM payment_pairs LEFT JOIN addresses ON uuid = court_uuid
    WHERE pay_time IS NOT NULL
)
SELECT pay_month, CASE WHEN province IS NULL THEN 'all' WHEN city IS NULL THEN 'province' ELSE 'city' END AS region_level,
    province, city, count(*) AS payments, round(coalesce(sum(amount), 0), 2)::DECIMAL(18, 2) AS total_money
FROM located GROUP BY pay_month, ROLLUP (province, city)
