WITH RECURSIVE active AS (
    SELECT uuid, nullif(parent_uuid, '') AS parent, nullif(court_uuid, '') AS court FROM erp_org WHERE delete_flag = 1
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY update_time DESC, parent_uuid DESC, court_uuid DESC) = 1
),
subtrees AS (
    SELECT uuid, uuid AS member, court FROM active
    UNION
    SELECT subtrees.uuid, active.uuid, active.court FROM subtrees JOIN active ON active.parent = subtrees.member
),
takings AS (
    SELECT uuid, count(*) AS pairs, sum(amount) AS money
    FROM (SELECT DISTINCT uuid, court FROM subtrees) JOIN payment_pairs ON court_uuid = court
    GROUP BY uuid
)
SELECT uuid, count(*) AS units, count(DISTINCT court) AS courts, coalesce(pairs, 0) AS payments,
    round(coalesce(money, 0), 2)::DECIMAL(18, 2) AS total_money
FROM subtrees LEFT JOIN takings USING (uuid)
GROUP BY uuid, pairs, money
