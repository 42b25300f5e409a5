-- Validity intervals of each camera's registry state; a change takes effect at the next 5-minute boundary,
-- and at each effective time the greatest seq in effect wins.
WITH changes AS (
    SELECT DISTINCT * FROM registry_changes
), effective AS (
    SELECT *, to_timestamp(ceil(epoch_us(changed_at) / 300000000.0) * 300) AS effective_at FROM changes
), times AS (
    SELECT DISTINCT camera_id, effective_at FROM effective
), winners AS (
    SELECT t.camera_id, t.effective_at, max(e.seq) AS seq
    FROM times t JOIN effective e ON e.camera_id = t.camera_id AND e.effective_at <= t.effective_at
    GROUP BY ALL
), states AS (
    SELECT w.camera_id, w.effective_at AS valid_from, e.latitude, e.longitude, e.road_segment_id, e.deleted, w.seq
    FROM winners w JOIN effective e ON e.camera_id = w.camera_id AND e.seq = w.seq
    UNION ALL
    SELECT camera_id, NULL, latitude, longitude, road_segment_id, false, NULL FROM camera_registry
), changed AS (
    SELECT * FROM states
    QUALIFY coalesce(seq, -1) <> coalesce(lag(seq) OVER (PARTITION BY camera_id ORDER BY valid_from NULLS FIRST), -2)
), bounded AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY camera_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changed
)
SELECT camera_id, valid_from, valid_to, latitude, longitude, road_segment_id FROM bounded WHERE NOT deleted
