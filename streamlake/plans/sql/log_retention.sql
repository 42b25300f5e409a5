-- Distinct records of the camera topic appended within 7 days of the newest one.
SELECT DISTINCT * FROM camera_feed
WHERE timestamp >= (SELECT max(timestamp) FROM camera_feed) - INTERVAL 604800 SECOND
