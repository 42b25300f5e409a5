-- Congestion alerts per segment and UTC hour of window start.
WITH speeds AS (
    SELECT * FROM speed_log WHERE road_segment_id IS NOT NULL AND speed_mph IS NOT NULL AND speed_mph <= 200
), steps AS (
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
), alerts AS (
    SELECT sha256(road_segment_id || '|' || strftime(to_timestamp(w * 60), '%Y-%m-%dT%H:%M:%SZ')) AS alert_id,
        road_segment_id, to_timestamp(w * 60) AS window_start, to_timestamp((w + 60) * 60) AS window_end,
        avg_speed, slow_cars, threshold
    FROM slow WHERE slow_cars >= 10
)
SELECT road_segment_id, date_trunc('hour', window_start) AS hour_start, count(*) AS alerts,
    max(slow_cars) AS max_slow_cars, min(threshold) AS min_threshold
FROM alerts GROUP BY ALL
