-- Every distinct raw camera read with its UTC event date.
SELECT DISTINCT *, CAST(event_time AS DATE) AS event_date FROM camera_reads
