-- Every landed speed against every sliding window holding it.
WITH speeds AS (
    SELECT * FROM speed_log WHERE road_segment_id IS NOT NULL AND speed_mph IS NOT NULL AND speed_mph <= 200
), steps AS (
    SELECT *, CAST(floor(epoch_us(event_time) / 60000000.0) AS BIGINT) AS step FROM speeds
), spread AS (
    SELECT *, step - k AS w FROM steps CROSS JOIN range(60) AS t(k)
)
SELECT road_segment_id, to_timestamp(w * 60) AS window_start, plate_text, event_time, speed_mph,
    avg(speed_mph) OVER (PARTITION BY road_segment_id, w) AS window_avg,
    speed_mph < avg(speed_mph) OVER (PARTITION BY road_segment_id, w) * 0.80 AS is_slow
FROM spread
