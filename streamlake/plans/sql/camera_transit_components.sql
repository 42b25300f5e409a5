-- Connected groups of cameras linked by a plate passing directly between them; each group is named
-- by its smallest camera id.
WITH RECURSIVE reads AS (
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
), located AS (
    SELECT d.read_id, d.plate_text, d.camera_id, d.event_time, r.latitude, r.longitude, r.road_segment_id
    FROM dedup d JOIN camera_registry r ON d.camera_id = r.camera_id
    WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND r.road_segment_id IS NOT NULL
), prev AS (
    SELECT *,
        lag(read_id) OVER w AS prev_read_id, lag(camera_id) OVER w AS prev_camera_id,
        lag(event_time) OVER w AS prev_event_time, lag(latitude) OVER w AS prev_latitude,
        lag(longitude) OVER w AS prev_longitude
    FROM located WINDOW w AS (PARTITION BY plate_text ORDER BY event_time, read_id)
), gaps AS (
    SELECT *, (epoch_us(event_time) - epoch_us(prev_event_time)) / 1000000.0 AS gap_seconds FROM prev
), pairs AS (
    SELECT read_id, plate_text, road_segment_id, event_time, camera_id, prev_camera_id,
        2 * 3958.8 * asin(sqrt(pow(sin((radians(latitude) - radians(prev_latitude)) / 2), 2)
            + cos(radians(prev_latitude)) * cos(radians(latitude))
              * pow(sin((radians(longitude) - radians(prev_longitude)) / 2), 2))) / (gap_seconds / 3600.0) AS speed_mph
    FROM gaps
    WHERE prev_read_id IS NOT NULL AND prev_camera_id <> camera_id AND gap_seconds > 0 AND gap_seconds < 7200
), speeds AS (
    SELECT * FROM pairs WHERE speed_mph <= 200
), edges AS (
    SELECT prev_camera_id AS a, camera_id AS b FROM speeds
    UNION SELECT camera_id, prev_camera_id FROM speeds
    UNION SELECT camera_id, camera_id FROM speeds
    UNION SELECT prev_camera_id, prev_camera_id FROM speeds
), reach(src, dst) AS (
    SELECT a, b FROM edges
    UNION
    SELECT r.src, e.b FROM reach r JOIN edges e ON e.a = r.dst
), named AS (
    SELECT src AS camera_id, min(dst) AS component FROM reach GROUP BY src
)
SELECT camera_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM named
