-- Silences of 10 minutes or more after a camera's distinct reads; open (no gap_end) up to the feed's last read.
WITH reads AS (
    SELECT DISTINCT * FROM camera_reads
), ordered AS (
    SELECT camera_id, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY camera_id ORDER BY event_time, read_id) AS gap_end
    FROM reads
), measured AS (
    SELECT *, (epoch_us(coalesce(gap_end, (SELECT max(event_time) FROM reads))) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
    FROM ordered
)
SELECT camera_id, gap_start, gap_end, gap_seconds FROM measured WHERE gap_seconds >= 600
