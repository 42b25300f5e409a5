"""Camera registry: lookups, changelog compaction, snapshot merge and history.

The registry is a dimension of about one row per camera. It is broadcast to
the reads only after its row count is checked against a bound; above the
bound the join falls back to a shuffle, where adaptive execution splits
skewed cameras.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlake.functions import geo
from streamlake.functions.timecols import next_boundary

# Largest registry or history table that is broadcast to the reads.
BROADCAST_MAX_ROWS = 2_000_000

REFRESH_SECONDS = 300

LOCATION = ["latitude", "longitude", "road_segment_id"]


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def usable(registry: DataFrame) -> DataFrame:
    """Registry rows that can locate a read: position and segment all present."""
    return registry.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("road_segment_id").isNotNull()).select("camera_id", *LOCATION)


def lookup(reads: DataFrame, registry: DataFrame, how: str = "inner") -> DataFrame:
    """Join reads to usable registry rows on the exact camera id."""
    return reads.join(sized_broadcast(usable(registry)), "camera_id", how)


CHANGE_VALUE = "latitude DOUBLE, longitude DOUBLE, road_segment_id STRING"


def change_records(changes: DataFrame) -> DataFrame:
    """Registry changes as records of a topic keyed by camera, each change once, in log order.

    The value is the position and segment as JSON, or null for a deletion, so that a
    compacted topic forgets the camera. ``offset`` and ``timestamp`` are the change's own.
    """
    value = F.to_json(F.struct(*LOCATION), {"ignoreNullFields": "false"})
    return changes.distinct().orderBy("seq").select(
        F.col("camera_id").alias("key"), F.when(~F.col("deleted"), value).alias("value"),
        F.col("seq").alias("offset"), F.col("changed_at").alias("timestamp"))


def read_changes(records: DataFrame) -> DataFrame:
    """Location changes from the records of the registry topic."""
    place = F.from_json("value", CHANGE_VALUE)
    return records.select(
        F.col("offset").alias("seq"), F.col("key").alias("camera_id"), *[place[c].alias(c) for c in LOCATION],
        F.col("timestamp").alias("changed_at"), F.col("value").isNull().alias("deleted"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per camera, the change with the greatest ``seq`` (deletions included)."""
    rec = F.struct("seq", "deleted", "latitude", "longitude", "road_segment_id", "changed_at")
    last = changes.groupBy("camera_id").agg(F.max(rec).alias("_c"))
    return last.select("camera_id", *[F.col("_c")[c].alias(c) for c in
                                      ("latitude", "longitude", "road_segment_id", "seq",
                                       "changed_at", "deleted")])


def compact(changes: DataFrame) -> DataFrame:
    """Snapshot from the changelog: latest change per camera, deleted cameras absent."""
    return latest_changes(changes).where(~F.col("deleted")).drop("deleted")


def merge_snapshot(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changelog into the snapshot; ``source`` tells which side a row came from."""
    latest = latest_changes(changes).select(
        "camera_id", "deleted", *[F.col(c).alias(f"_c_{c}") for c in LOCATION])
    merged = registry.join(latest, "camera_id", "full_outer")
    changed = F.col("deleted").isNotNull()
    out = merged.where(~F.coalesce(F.col("deleted"), F.lit(False))).select(
        "camera_id",
        *[F.when(changed, F.col(f"_c_{c}")).otherwise(F.col(c)).alias(c) for c in LOCATION],
        F.when(changed, "change").otherwise("snapshot").alias("source"))
    return out


def history(registry: DataFrame, changes: DataFrame, refresh_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of each camera state.

    A change takes effect at the first refresh boundary at or after
    ``changed_at``. The state in force at time t is the change with the
    greatest ``seq`` among those in effect by t, or the snapshot row when none
    is, so a change overtaken by a higher ``seq`` that took effect no later is
    never in force. Deletions end a state and start none.
    """
    rec = F.struct("seq", "deleted", *LOCATION)
    eff = (changes.withColumn("valid_from", next_boundary(F.col("changed_at"), refresh_seconds))
           .groupBy("camera_id", "valid_from").agg(F.max(rec).alias("_c"))
           .select("camera_id", "valid_from", *[F.col("_c")[c].alias(c) for c in ("seq", "deleted", *LOCATION)]))
    by_time = Window.partitionBy("camera_id").orderBy("valid_from")
    in_force = (eff.withColumn("_top", F.max("seq").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
                .where(F.col("_top").isNull() | (F.col("seq") > F.col("_top"))).drop("_top"))
    first_change = in_force.groupBy("camera_id").agg(F.min("valid_from").alias("valid_to"))
    snapshot = (registry.join(first_change, "camera_id", "left")
                .select("camera_id", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *LOCATION))
    changed = (in_force.withColumn("valid_to", F.lead("valid_from").over(by_time))
               .where(~F.col("deleted")).select("camera_id", "valid_from", "valid_to", *LOCATION))
    return snapshot.unionByName(changed)


def lookup_as_of(reads: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Locate each read by the camera state in force at its ``event_time``.

    A camera's states have disjoint validity intervals, so a read matches at
    most one; with ``how="left"`` unmatched reads keep NULL positions."""
    usable_states = states.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                                 & F.col("road_segment_id").isNotNull())
    s = sized_broadcast(usable_states).alias("s")
    r = reads.alias("r")
    cond = ((F.col("r.camera_id") == F.col("s.camera_id"))
            & (F.col("s.valid_from").isNull() | (F.col("s.valid_from") <= F.col("r.event_time")))
            & (F.col("s.valid_to").isNull() | (F.col("r.event_time") < F.col("s.valid_to"))))
    return r.join(s, cond, how).select("r.*", *[F.col(f"s.{c}") for c in LOCATION])


def segment_pairs(registry: DataFrame) -> DataFrame:
    """Every unordered pair of distinct located cameras on the same road segment,
    with the great-circle miles between them (``camera_a < camera_b``).

    The output is by nature quadratic in a segment's camera count; the pairs
    come from an equi-join on the segment, so adaptive execution splits a
    segment holding many cameras across tasks.
    """
    cams = usable(registry)
    a = cams.select(F.col("road_segment_id"), F.col("camera_id").alias("camera_a"),
                    F.col("latitude").alias("_lat_a"), F.col("longitude").alias("_lon_a"))
    b = cams.select(F.col("road_segment_id"), F.col("camera_id").alias("camera_b"),
                    F.col("latitude").alias("_lat_b"), F.col("longitude").alias("_lon_b"))
    pairs = a.join(b, "road_segment_id").where(F.col("camera_a") < F.col("camera_b"))
    return pairs.select("road_segment_id", "camera_a", "camera_b",
                        geo.haversine_miles(F.col("_lat_a"), F.col("_lon_a"),
                                            F.col("_lat_b"), F.col("_lon_b")).alias("miles"))
