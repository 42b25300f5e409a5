"""Column functions: JSON field extraction, geometry, time buckets and ids."""
