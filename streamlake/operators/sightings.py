"""Pairing a plate's consecutive sightings into speeds, with the state lifetime.

The batch form of per-plate state: the state is the plate's last located
read, every located read replaces it, and a state older than the lifetime is
gone. Consecutive reads come from ``previous_row``, which splits each plate
into 5-minute buckets so a plate seen all week (a fleet vehicle) is not sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.functions import geo
from streamlake.functions.timecols import bucket
from streamlake.operators.ordering import previous_row

STATE_TTL_SECONDS = 7200
MAX_PLAUSIBLE_MPH = 200.0
# Ordering buckets per plate: a plate seen very often (an unreadable-plate
# placeholder, a fleet vehicle) is sorted five minutes at a time.
PLATE_BUCKET_SECONDS = 300

PREVIOUS = ["read_id", "camera_id", "event_time", "latitude", "longitude"]


def previous_sighting(located: DataFrame, bucket_seconds: int = PLATE_BUCKET_SECONDS) -> DataFrame:
    """Each located read with the same plate's previous located read (``prev_*``)."""
    return previous_row(located, ["plate_text"], ["event_time", "read_id"], PREVIOUS,
                        bucket(F.col("event_time"), bucket_seconds))


def with_gap(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("gap_seconds", geo.elapsed_seconds(F.col("prev_event_time"), F.col("event_time")))


def expired_states(pairs: DataFrame, ttl_seconds: int = STATE_TTL_SECONDS) -> DataFrame:
    """Reads whose previous sighting is ``ttl_seconds`` or more older: a fresh state."""
    return (with_gap(pairs).where(F.col("prev_read_id").isNotNull()
                                  & (F.col("gap_seconds") >= F.lit(float(ttl_seconds))))
            .select("read_id", "plate_text", "event_time", "gap_seconds"))


def speeds(pairs: DataFrame, ttl_seconds: int = STATE_TTL_SECONDS, keep_prev: bool = False) -> DataFrame:
    """A speed for each read whose previous sighting is at another camera, earlier
    by more than 0 and less than ``ttl_seconds``. Segment and time are the later read's."""
    g = with_gap(pairs)
    paired = g.where(F.col("prev_read_id").isNotNull() & (F.col("prev_camera_id") != F.col("camera_id"))
                     & (F.col("gap_seconds") > 0) & (F.col("gap_seconds") < F.lit(float(ttl_seconds))))
    miles = geo.haversine_miles(F.col("prev_latitude"), F.col("prev_longitude"),
                                F.col("latitude"), F.col("longitude"))
    out = paired.withColumn("miles", miles).withColumn(
        "speed_mph", geo.speed_mph(F.col("miles"), F.col("gap_seconds")))
    cols = ["read_id", "plate_text", "road_segment_id", "speed_mph", "event_time"]
    if keep_prev:
        cols += ["camera_id", "prev_camera_id", "gap_seconds"]
    return out.select(*cols)


def plausible(speed_events: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Drop speeds above ``max_mph`` as noise; exactly ``max_mph`` stays."""
    return speed_events.where(F.col("speed_mph") <= F.lit(max_mph))
