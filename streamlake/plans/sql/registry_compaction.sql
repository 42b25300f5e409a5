-- The latest change per camera by seq; cameras whose latest change deletes them are absent.
WITH changes AS (
    SELECT DISTINCT * FROM registry_changes
), latest AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY seq DESC) = 1
)
SELECT camera_id, latitude, longitude, road_segment_id, seq, changed_at FROM latest WHERE NOT deleted
