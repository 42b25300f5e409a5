-- Mean speed per segment and UTC hour against the same segment's hour a day earlier.
WITH speeds AS (
    SELECT * FROM speed_log WHERE road_segment_id IS NOT NULL AND speed_mph IS NOT NULL AND speed_mph <= 200
), hourly AS (
    SELECT road_segment_id, date_trunc('hour', event_time) AS hour_start, count(*) AS speeds, avg(speed_mph) AS avg_speed
    FROM speeds GROUP BY ALL
)
SELECT h.road_segment_id, h.hour_start, h.speeds, h.avg_speed, p.speeds AS prior_speeds,
    p.avg_speed AS prior_avg_speed, h.avg_speed - p.avg_speed AS speed_change
FROM hourly h LEFT JOIN hourly p
    ON p.road_segment_id = h.road_segment_id AND p.hour_start = h.hour_start - INTERVAL 24 HOUR
