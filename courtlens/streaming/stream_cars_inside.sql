SELECT carnum, courtid, intime AS inside_since
FROM (
    SELECT *, coalesce(outtime, '') <> '' AS is_exit, if(is_exit, left_at, entered_at) AS happened
    FROM stay_messages WHERE courtid <> '' AND length(carnum) >= 7
)
WHERE happened IS NOT NULL
QUALIFY NOT is_exit AND row_number() OVER (PARTITION BY carnum ORDER BY happened DESC, is_exit DESC, courtid DESC) = 1
