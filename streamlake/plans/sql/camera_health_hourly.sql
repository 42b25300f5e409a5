-- Distinct reads per camera and UTC hour of event time, with their quality counts.
WITH reads AS (
    SELECT DISTINCT * FROM camera_reads
), marked AS (
    SELECT *, max(event_time) OVER (ORDER BY arrival_time, read_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark
    FROM reads
)
SELECT camera_id, date_trunc('hour', event_time) AS hour_start, count(*) AS reads,
    count(*) FILTER (WHERE confidence IS NULL OR confidence < 0.80) AS low_confidence,
    count(*) FILTER (WHERE plate_text IS NULL OR plate_text = '') AS no_plate,
    count(*) FILTER (WHERE event_time < watermark) AS late
FROM marked GROUP BY ALL
