WITH RECURSIVE units AS (
    SELECT uuid, nullif(first(parent_uuid ORDER BY update_time DESC, parent_uuid DESC), '') AS parent
    FROM erp_org WHERE delete_flag = 1 GROUP BY uuid
),
placed AS (
    SELECT uuid, if(parent IS NULL, 'rooted', 'orphan') AS status, uuid AS top_uuid, 0 AS depth, uuid AS uuid_path
    FROM units WHERE parent IS NULL OR parent NOT IN (SELECT uuid FROM units)
    UNION ALL
    SELECT units.uuid, status, top_uuid, depth + 1, uuid_path || '/' || units.uuid
    FROM placed JOIN units ON units.parent = placed.uuid
)
SELECT uuid, coalesce(status, 'loop') AS status, top_uuid, depth, uuid_path FROM units LEFT JOIN placed USING (uuid)
