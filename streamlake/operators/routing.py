"""Routing camera reads through the traffic job's admission stages.

Each distinct read takes exactly one route, first match wins:

``late``            older than the watermark when it arrived (enters no window)
``low_confidence``  confidence NULL or below the minimum
``no_plate``        plate text NULL
``duplicate``       not the first read of its plate and camera in a 5 s bucket
``unknown_camera``  camera not located by the registry (dead letter)
``located``         passed on to speed pairing

Routing is one DataFrame with a ``route`` column, so every output is one
filter of the same plan and the rejection counters are one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlake.functions.timecols import bucket
from streamlake.operators import lateness, registry as reg
from streamlake.schemas import READ_COLUMNS

MIN_CONFIDENCE = 0.80
DEDUP_SECONDS = 5

REJECT_ROUTES = ["late", "low_confidence", "no_plate", "duplicate", "unknown_camera"]


def confident(reads: DataFrame, minimum: float = MIN_CONFIDENCE) -> DataFrame:
    """Reads with confidence at least ``minimum``; NULL confidence fails."""
    return reads.where(F.col("confidence") >= F.lit(minimum))


def first_in_bucket(reads: DataFrame, seconds: int = DEDUP_SECONDS, among: Column | None = None) -> Column:
    """True for the read with the smallest ``(event_time, read_id)`` per plate,
    camera and epoch-aligned ``seconds`` bucket; with ``among``, only rows where
    it holds compete, and the others form groups of their own."""
    keys = [F.col("plate_text"), F.col("camera_id"), bucket(F.col("event_time"), seconds)]
    if among is not None:
        keys.insert(0, among)
    w = Window.partitionBy(*keys).orderBy("event_time", "read_id")
    return F.row_number().over(w) == 1


def tumbling_dedup(candidates: DataFrame, seconds: int = DEDUP_SECONDS) -> DataFrame:
    """Keep the first read per plate, camera and bucket (a top-1 per group that
    Spark limits on the map side before the shuffle)."""
    return (candidates.withColumn("_first", first_in_bucket(candidates, seconds))
            .where(F.col("_first")).drop("_first"))


def route_reads(reads: DataFrame, registry: DataFrame | None,
                min_confidence: float = MIN_CONFIDENCE, dedup_seconds: int = DEDUP_SECONDS,
                locate=None) -> DataFrame:
    """Distinct reads with ``watermark``, ``route`` and, for located reads, position and segment.

    One pass over the reads: the watermark, then the first three routes as a
    projection, the duplicate route from one window whose groups keep the
    still-unrouted reads apart, and the location from a left join of every
    read. ``locate`` left-joins reads to ``latitude, longitude,
    road_segment_id``; the default is the snapshot lookup.
    """
    marked = lateness.with_watermark(reads)
    route = (F.when(lateness.is_late(marked), "late")
             .when(F.coalesce(F.col("confidence") < F.lit(min_confidence), F.lit(True)), "low_confidence")
             .when(F.col("plate_text").isNull(), "no_plate"))
    staged = marked.withColumn("route", route)
    open_ = F.col("route").isNull()
    staged = staged.withColumn(
        "route", F.when(open_ & ~first_in_bucket(staged, dedup_seconds, among=open_), "duplicate")
        .otherwise(F.col("route")))
    if locate is None:
        located = reg.lookup(staged, registry, "left")
    else:
        located = locate(staged)
    open_ = F.col("route").isNull()
    found = F.col("road_segment_id").isNotNull()
    return located.select(
        *READ_COLUMNS, "watermark",
        F.when(open_ & found, "located").when(open_, "unknown_camera").otherwise(F.col("route")).alias("route"),
        *[F.when(open_ & found, F.col(c)).alias(c) for c in reg.LOCATION])


def rejection_counts(routed: DataFrame, speeds: DataFrame, max_mph: float) -> DataFrame:
    """Rejected reads per route, plus ``over_speed``; every reason present, zero allowed."""
    reasons = routed.sparkSession.createDataFrame([(r,) for r in [*REJECT_ROUTES, "over_speed"]],
                                                  "reason string")
    reads = (routed.where(F.col("route") != "located").groupBy(F.col("route").alias("reason"))
             .agg(F.count(F.lit(1)).alias("rejected")))
    fast = speeds.where(F.col("speed_mph") > F.lit(max_mph)).agg(
        F.lit("over_speed").alias("reason"), F.count(F.lit(1)).alias("rejected"))
    counts = reads.unionByName(fast)
    return (reasons.join(counts, "reason", "left")
            .select("reason", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
