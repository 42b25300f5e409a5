-- Distinct reads with plate confidence of at least 0.80.
SELECT DISTINCT * FROM camera_reads WHERE confidence >= 0.80
