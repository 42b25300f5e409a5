-- The snapshot with the changelog upserted: changed cameras take their latest change, deleted ones go.
WITH changes AS (
    SELECT DISTINCT * FROM registry_changes
), latest AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY seq DESC) = 1
)
SELECT camera_id, latitude, longitude, road_segment_id, 'change' AS source FROM latest WHERE NOT deleted
UNION ALL
SELECT camera_id, latitude, longitude, road_segment_id, 'snapshot' AS source FROM camera_registry
WHERE camera_id NOT IN (SELECT camera_id FROM changes)
