-- Haversine miles between every two located cameras on the same road segment.
WITH cams AS (
    SELECT * FROM camera_registry
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND road_segment_id IS NOT NULL
)
SELECT a.road_segment_id, a.camera_id AS camera_a, b.camera_id AS camera_b,
    2 * 3958.8 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS miles
FROM cams a JOIN cams b ON a.road_segment_id = b.road_segment_id AND a.camera_id < b.camera_id
