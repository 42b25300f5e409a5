"""Epoch-aligned time buckets and the ids and dates derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def bucket(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket ``[k*seconds, (k+1)*seconds)`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)).cast("bigint")


def bucket_start(index: Column, seconds: int) -> Column:
    return F.timestamp_micros(index * F.lit(seconds * MICROS))


def next_boundary(ts: Column, seconds: int) -> Column:
    """The first epoch-aligned boundary at or after ``ts``."""
    us = F.unix_micros(ts)
    step = F.lit(seconds * MICROS)
    return F.timestamp_micros(F.ceil(us / step).cast("bigint") * step)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def alert_id(segment: Column, window_start: Column) -> Column:
    """Deterministic alert id: SHA-256 of the segment and the window start in ISO text."""
    iso = F.date_format(window_start, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.sha2(F.concat_ws("|", segment, iso), 256)
