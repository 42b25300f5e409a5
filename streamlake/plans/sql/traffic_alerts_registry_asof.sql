-- The traffic job with each read located by the registry in force at its event time.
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
), located AS (
    SELECT read_id, plate_text, camera_id, event_time, latitude, longitude, road_segment_id FROM state
    WHERE in_force AND latitude IS NOT NULL AND longitude IS NOT NULL AND road_segment_id IS NOT NULL
), prev AS (
    SELECT *,
        lag(read_id) OVER w AS prev_read_id, lag(camera_id) OVER w AS prev_camera_id,
        lag(event_time) OVER w AS prev_event_time, lag(latitude) OVER w AS prev_latitude,
        lag(longitude) OVER w AS prev_longitude
    FROM located WINDOW w AS (PARTITION BY plate_text ORDER BY event_time, read_id)
), gaps AS (
    SELECT *, (epoch_us(event_time) - epoch_us(prev_event_time)) / 1000000.0 AS gap_seconds FROM prev
), pairs AS (
    SELECT read_id, plate_text, road_segment_id, event_time,
        2 * 3958.8 * asin(sqrt(pow(sin((radians(latitude) - radians(prev_latitude)) / 2), 2)
            + cos(radians(prev_latitude)) * cos(radians(latitude))
              * pow(sin((radians(longitude) - radians(prev_longitude)) / 2), 2))) / (gap_seconds / 3600.0) AS speed_mph
    FROM gaps
    WHERE prev_read_id IS NOT NULL AND prev_camera_id <> camera_id AND gap_seconds > 0 AND gap_seconds < 7200
), speeds AS (
    SELECT * FROM pairs WHERE speed_mph <= 200
)
, steps AS (
    SELECT road_segment_id, speed_mph, CAST(floor(epoch_us(event_time) / 60000000.0) AS BIGINT) AS step FROM speeds
), spread AS (
    SELECT road_segment_id, speed_mph, step - k AS w FROM steps CROSS JOIN range(60) AS t(k)
), stats AS (
    SELECT road_segment_id, w, count(*) AS speeds, sum(speed_mph) AS speed_sum, sum(speed_mph) / count(*) AS avg_speed
    FROM spread GROUP BY road_segment_id, w
), slow AS (
    SELECT st.road_segment_id, st.w, st.speeds, st.speed_sum, st.avg_speed, st.avg_speed * 0.80 AS threshold,
        count(*) FILTER (WHERE sp.speed_mph < st.avg_speed * 0.80) AS slow_cars
    FROM stats st JOIN spread sp ON sp.road_segment_id = st.road_segment_id AND sp.w = st.w
    GROUP BY ALL
)
SELECT sha256(road_segment_id || '|' || strftime(to_timestamp(w * 60), '%Y-%m-%dT%H:%M:%SZ')) AS alert_id,
    road_segment_id, to_timestamp(w * 60) AS window_start, to_timestamp((w + 60) * 60) AS window_end,
    avg_speed, slow_cars, threshold
FROM slow WHERE slow_cars >= 10
