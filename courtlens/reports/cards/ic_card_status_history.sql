WITH states AS (
    SELECT rowkey, updatetime, max(cardstatustext) AS status
    FROM cards WHERE cardstatustext <> '' AND saved_at IS NOT NULL GROUP BY ALL
),
changes AS (FROM states QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY rowkey ORDER BY updatetime))
SELECT rowkey, (row_number() OVER life)::INTEGER AS period_no, status AS cardstatustext, updatetime AS valid_from,
    lead(updatetime) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY rowkey ORDER BY updatetime)
