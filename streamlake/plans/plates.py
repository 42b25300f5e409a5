"""Reports that follow number plates: misread plates, routes, and what late reads would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake import session
from streamlake.functions import geo
from streamlake.functions.timecols import bucket
from streamlake.operators import lateness, registry as reg, routing, sightings, windows
from streamlake.operators.ordering import positions, previous_among, previous_row, running_last
from streamlake.plans.traffic import inputs, snapshot_stages

NEARBY_SECONDS = 600


def misread_candidates(located: DataFrame, seconds: int = NEARBY_SECONDS) -> DataFrame:
    """Plates seen once, and those of repeatedly seen plates nearby that differ in one character.

    Plates meet through an index of their texts with one position left out, so only
    plates that do differ in one character are ever compared. Reads are then looked up by
    plate, segment and time bucket.
    """
    seen = located.groupBy("plate_text").agg(F.count("*").alias("reads"))
    place = F.explode(F.sequence(F.lit(1), F.length("plate_text")))
    indexed = seen.where("plate_text != ''").withColumn("at", place).select(
        "plate_text", "reads", "at", F.concat(F.expr("substring(plate_text, 1, at - 1)"), F.lit("\0"), F.expr("substring(plate_text, at + 1)")).alias("rest"))
    alike = indexed.where("reads = 1").select(F.col("plate_text").alias("read_plate"), "at", "rest").join(
        indexed.where("reads > 1").select(F.col("plate_text").alias("likely_plate"), "at", "rest"), ["at", "rest"])
    near = F.sequence(*[bucket(F.col("event_time"), seconds) + i for i in (-1, 1)])
    suspects = located.withColumnRenamed("plate_text", "read_plate").join(alike, "read_plate").select(
        "read_id", "read_plate", "likely_plate", "road_segment_id", "event_time", F.explode(near).alias("_b"))
    others = located.select(F.col("plate_text").alias("likely_plate"), "road_segment_id", F.col("event_time").alias("other_time"),
                            bucket(F.col("event_time"), seconds).alias("_b"))
    gap = F.abs(geo.elapsed_seconds(F.col("event_time"), F.col("other_time")))
    return (suspects.join(others, ["likely_plate", "road_segment_id", "_b"]).withColumn("gap", gap).where(F.col("gap") <= seconds)
            .groupBy("read_id", "read_plate", "likely_plate").agg(F.min("gap").alias("gap_seconds")))


def plate_misread_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings that a misread plate probably lost, each with the plate it may belong to."""
    path = f"{session.job_dir(spark, 'plate_misread_candidates')}/located"
    snapshot_stages(spark, data_dir).located.write.parquet(path)
    return misread_candidates(spark.read.parquet(path))


def routes(located: DataFrame) -> DataFrame:
    """Each trip's legs: the road segments passed in turn, with the speeds measured on them.

    A vehicle that is seen all week is never sorted in one task: trips and legs carry
    their first read across time buckets.
    """
    order, hour = ["event_time", "read_id"], bucket(F.col("event_time"), sightings.PLATE_BUCKET_SECONDS)
    previous = previous_row(located, ["plate_text"], order, [*sightings.PREVIOUS, "road_segment_id"], hour)
    known = sightings.with_gap(previous)
    new_trip = F.col("prev_read_id").isNull() | (F.col("gap_seconds") >= sightings.STATE_TTL_SECONDS)
    new_leg = new_trip | (F.col("prev_road_segment_id") != F.col("road_segment_id"))
    starts = F.struct(*order)
    marked = running_last(known, ["plate_text"], order, F.when(new_leg, F.struct(starts.alias("leg"), new_trip.alias("first"))), hour, "_leg")
    speeds = sightings.plausible(sightings.speeds(previous)).select("read_id", "speed_mph")
    legs = (marked.join(speeds, "read_id", "left").groupBy("plate_text", "_leg", "road_segment_id").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count("speed_mph").alias("speeds"),
        F.avg("speed_mph").alias("avg_speed_mph")).withColumns({
            "event_time": F.col("_leg.leg.event_time"), "read_id": F.col("_leg.leg.read_id")}))
    in_trips = running_last(legs, ["plate_text"], order, F.when(F.col("_leg.first"), starts), hour, "_trip")
    return positions(in_trips, ["plate_text", "_trip"], order, hour).select(
        "plate_text", F.col("_trip.event_time").alias("trip_start"), F.col("position").cast("int").alias("position"), "road_segment_id",
        "first_seen", "last_seen", "speeds", "avg_speed_mph")


def plate_route_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate trip, the road segments passed in order and the mean speed on each."""
    path = f"{session.job_dir(spark, 'plate_route_speeds')}/located"
    snapshot_stages(spark, data_dir).located.write.parquet(path)
    return routes(spark.read.parquet(path))


FIRST, RESTATED = "f", "r"


def restated_alerts(reads: DataFrame, registry: DataFrame) -> DataFrame:
    """Windows that alert without late reads, with them, or both, with the figures of both runs.

    Most reads are in both runs, so a read moves through the shuffles once, marked with the
    runs that keep it, and is paired in each of them. One shuffle by plate and hour serves
    deduplication and pairing. Only the speeds are told apart by a letter before their segment.
    """
    marked = lateness.with_watermark(reads, copies=True)
    placed = (routing.confident(marked).where("plate_text IS NOT NULL")
              .select("read_id", "camera_id", "plate_text", "event_time", (~lateness.is_late(marked)).alias("on_time"),
                      bucket(F.col("event_time"), 3600).alias("hour")).repartition("plate_text", "hour"))
    group = (Window.partitionBy("plate_text", "hour", "camera_id", bucket(F.col("event_time"), routing.DEDUP_SECONDS))
             .orderBy("event_time", "read_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = placed.withColumns({FIRST: F.col("on_time") & (F.count_if("on_time").over(group) == 1),
                               RESTATED: F.count("*").over(group) == 1}).where(F.col(FIRST) | F.col(RESTATED))
    previous = previous_among(reg.lookup(kept, registry), ["plate_text"], ["event_time", "read_id"], sightings.PREVIOUS,
                              F.col("hour"), {f"before_{run}": F.col(run) for run in (FIRST, RESTATED)})
    runs = F.array(*[F.when(F.col(run), F.struct(F.lit(run).alias("run"), F.col(f"before_{run}").alias("before"))) for run in (FIRST, RESTATED)])
    pairs = previous.withColumn("in", F.explode(F.array_compact(runs))).select(
        "read_id", "plate_text", "camera_id", "event_time", *reg.LOCATION[:2], F.concat("in.run", "road_segment_id").alias("road_segment_id"),
        *[F.col(f"in.before.{c}").alias(f"prev_{c}") for c in sightings.PREVIOUS])
    slow = windows.slow_counts(sightings.plausible(sightings.speeds(pairs)))

    def of(run: str, value: str) -> F.Column:
        return F.max(F.when(F.col("road_segment_id").startswith(run), F.col(value)))

    both = slow.groupBy(F.expr("substring(road_segment_id, 2)").alias("segment"), "window_start").agg(
        of(FIRST, "avg_speed").alias("avg_speed"), F.coalesce(of(FIRST, "slow_cars"), F.lit(0)).alias("slow_cars"),
        of(RESTATED, "avg_speed").alias("restated_avg_speed"), F.coalesce(of(RESTATED, "slow_cars"), F.lit(0)).alias("restated_slow_cars"))
    before, now = (F.col(c) >= windows.MIN_SLOW_CARS for c in ("slow_cars", "restated_slow_cars"))
    return both.where(before | now).select(
        F.col("segment").alias("road_segment_id"), "window_start",
        F.when(before & now, "kept").when(now, "added").otherwise("withdrawn").alias("change"),
        "avg_speed", "slow_cars", "restated_avg_speed", "restated_slow_cars")


def late_read_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion alerts that late reads would have added, withdrawn or kept."""
    return restated_alerts(*inputs(spark, data_dir))
