-- Deduplicated reads located by the registry in force at their event time: the snapshot with every
-- change whose next 5-minute boundary is at or before that time, greatest seq winning.
WITH reads AS (
    SELECT DISTINCT * FROM camera_reads
), marked AS (
    SELECT *, max(event_time) OVER (ORDER BY arrival_time, read_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark
    FROM reads
), on_time AS (
    SELECT * FROM marked WHERE watermark IS NULL OR event_time >= watermark
), kept AS (
    SELECT * FROM on_time WHERE confidence >= 0.80 AND plate_text IS NOT NULL
), dedup AS (
    SELECT read_id, camera_id, event_time, plate_text, confidence, arrival_time FROM kept
    QUALIFY row_number() OVER (PARTITION BY plate_text, camera_id, floor(epoch_us(event_time) / 5000000.0)
                               ORDER BY event_time, read_id) = 1
), changes AS (
    SELECT DISTINCT * FROM registry_changes
), effective AS (
    SELECT *, to_timestamp(ceil(epoch_us(changed_at) / 300000000.0) * 300) AS effective_at FROM changes
), chosen AS (
    SELECT d.read_id, max(e.seq) AS seq
    FROM dedup d JOIN effective e ON e.camera_id = d.camera_id AND e.effective_at <= d.event_time
    GROUP BY d.read_id
), state AS (
    SELECT d.read_id, d.plate_text, d.camera_id, d.event_time,
        CASE WHEN c.seq IS NULL THEN r.camera_id IS NOT NULL ELSE NOT e.deleted END AS in_force,
        CASE WHEN c.seq IS NULL THEN r.latitude ELSE e.latitude END AS latitude,
        CASE WHEN c.seq IS NULL THEN r.longitude ELSE e.longitude END AS longitude,
        CASE WHEN c.seq IS NULL THEN r.road_segment_id ELSE e.road_segment_id END AS road_segment_id
    FROM dedup d
    LEFT JOIN chosen c ON c.read_id = d.read_id
    LEFT JOIN effective e ON e.camera_id = d.camera_id AND e.seq = c.seq
    LEFT JOIN camera_registry r ON r.camera_id = d.camera_id
)
SELECT read_id, plate_text, camera_id, event_time, latitude, longitude, road_segment_id FROM state
WHERE in_force AND latitude IS NOT NULL AND longitude IS NOT NULL AND road_segment_id IS NOT NULL
