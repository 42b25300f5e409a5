-- Each distinct record of the transaction log once, numbered from 1 within its partition in offset order.
WITH records AS (
    SELECT DISTINCT * FROM mempool_log
)
SELECT partition, "offset", row_number() OVER (PARTITION BY partition ORDER BY "offset") AS position,
    timestamp, key, value
FROM records
