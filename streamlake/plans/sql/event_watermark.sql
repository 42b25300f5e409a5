-- Each distinct read with the watermark in force when it arrived: the greatest event time
-- among reads strictly earlier in (arrival_time, read_id) order, minus 30 seconds.
WITH reads AS (
    SELECT DISTINCT * FROM camera_reads
)
SELECT read_id, event_time, arrival_time,
    max(event_time) OVER (ORDER BY arrival_time, read_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark
FROM reads
