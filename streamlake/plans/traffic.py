"""The traffic job: camera reads to speeds and congestion alerts.

Stages, each on the survivors of the last: late reads split off, unconfident
and plate-less reads dropped, repeated triggers removed, cameras located (the
rest dead-lettered), consecutive sightings paired into speeds, implausible
speeds dropped, and slow 60-minute segment windows raised as alerts.

``run_job`` writes every output: the raw lake table before any filter, the
late topic, the dead letters, the speed lake table, the alert table and topic,
and the rejection counters. Routed reads and paired speeds are written once
as working tables, which cuts the lineage so each output reads them instead
of recomputing the stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake import session
from streamlake.functions.timecols import utc_date
from streamlake.functions import geo
from streamlake.functions.timecols import bucket
from streamlake.operators import components as C
from streamlake.operators import decode, lateness, registry as reg, routing, sightings, windows
from streamlake.operators.ordering import running_last
from streamlake.schemas import ALERT_COLUMNS, READ_COLUMNS
from streamlake.sources import lake
from streamlake.sources.tables import distinct_reads, read_table
from streamlake.sources.topics import Topic

JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def json_value(cols: list[str]):
    return F.to_json(F.struct(*cols), JSON_TIME)


def late_records(late: DataFrame) -> DataFrame:
    """Late-topic records: key is the plate text, value the read as JSON."""
    return late.select(F.col("plate_text").alias("key"), json_value(READ_COLUMNS).alias("value"))


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alert-topic records: key is the road segment, value the alert as JSON."""
    return alerts.select(F.col("road_segment_id").alias("key"), json_value(ALERT_COLUMNS).alias("value"))


@dataclass
class Stages:
    """Lazy stage outputs over one routing of the reads."""

    routed: DataFrame

    def route(self, *names: str) -> DataFrame:
        return self.routed.where(F.col("route").isin(list(names)))

    @property
    def late(self) -> DataFrame:
        return self.route("late").select(*READ_COLUMNS, "watermark")

    @property
    def deduplicated(self) -> DataFrame:
        return self.route("located", "unknown_camera").select(*READ_COLUMNS)

    @property
    def unknown(self) -> DataFrame:
        return self.route("unknown_camera").select(*READ_COLUMNS)

    @property
    def located(self) -> DataFrame:
        return self.route("located").select("read_id", "plate_text", "camera_id", "event_time", *reg.LOCATION)

    @property
    def previous(self) -> DataFrame:
        return sightings.previous_sighting(self.located)

    def pair_speeds(self, keep_prev: bool = False) -> DataFrame:
        return sightings.speeds(self.previous, keep_prev=keep_prev)

    @property
    def speeds(self) -> DataFrame:
        return sightings.plausible(self.pair_speeds())


def stages(reads: DataFrame, registry: DataFrame | None, locate=None) -> Stages:
    return Stages(routing.route_reads(distinct_reads(reads), registry, locate=locate))


def camera_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed reads, each once."""
    session.prepare(spark)
    return distinct_reads(read_table(spark, data_dir, "camera_reads"))


def inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, data_dir, "camera_reads"), read_table(spark, data_dir, "camera_registry")


def snapshot_stages(spark: SparkSession, data_dir: str) -> Stages:
    reads, registry = inputs(spark, data_dir)
    return stages(reads, registry)


def as_of_locator(registry: DataFrame, changes: DataFrame):
    states = reg.history(registry, changes)
    return lambda reads: reg.lookup_as_of(reads, states, "left")


@dataclass
class JobOutputs:
    alerts: DataFrame
    speeds: DataFrame
    counters: DataFrame
    late: DataFrame
    dead_letters: DataFrame
    raw: DataFrame
    alert_topic: Topic
    late_topic: Topic


def run_job(spark: SparkSession, reads: DataFrame, registry: DataFrame | None, out_dir: str,
            locate=None) -> JobOutputs:
    """Run the traffic job over ``reads`` and write all of its outputs under ``out_dir``.

    Running it again over the same folder adds the reads that are new and computes
    everything from all stored reads, so several runs end with the outputs of one run
    over all reads. Only alerts that are new or changed are published, and alerts that
    no longer hold leave the alert table. ``streaming.incremental`` does the same with
    work that follows the new reads alone.
    """
    session.prepare(spark)
    raw = lake.append_new(spark, reads.withColumn("event_date", utc_date(F.col("event_time"))),
                          f"{out_dir}/lake/raw/camera-events", ["read_id"], "event_date")
    st = Stages(routing.route_reads(raw.select(*READ_COLUMNS), registry, locate=locate))     # raw holds each read once
    work = f"{out_dir}/work/{lake.new_version()}"
    st.routed.write.parquet(f"{work}/routed")
    routed = Stages(spark.read.parquet(f"{work}/routed"))

    late_topic = Topic("iot.camera-events.late", path=f"{out_dir}/topics/iot.camera-events.late")
    late_topic.publish(late_records(routed.late))
    unknown = routed.unknown.withColumn("event_date", utc_date(F.col("event_time")))
    dead_letters = lake.append_new(spark, unknown, f"{out_dir}/dead-letters/unknown-camera", ["read_id"], "event_date")

    routed.pair_speeds().write.parquet(f"{work}/pair-speeds")
    pairs = spark.read.parquet(f"{work}/pair-speeds")
    speeds = store_speeds(spark, sightings.plausible(pairs), out_dir)

    alerts = windows.alerts_from_speeds(speeds.drop("event_date"))
    before, stored = lake.replace_table(spark, alerts.withColumn("alert_date", utc_date(F.col("window_end"))),
                                        f"{out_dir}/lake/enriched/alerts", "alert_date")
    alert_topic = Topic("iot.traffic.alerts", path=f"{out_dir}/topics/iot.traffic.alerts")
    known = ["alert_id", "avg_speed", "slow_cars"]
    alert_topic.publish(alert_records(stored if before is None else stored.join(before.select(*known), known, "left_anti")))

    counters = routing.rejection_counts(routed.routed, pairs, sightings.MAX_PLAUSIBLE_MPH)
    counters.write.parquet(f"{work}/rejections")
    return JobOutputs(
        alerts=stored.select(*ALERT_COLUMNS), speeds=speeds,
        counters=spark.read.parquet(f"{work}/rejections"),
        late=routed.late, dead_letters=dead_letters.drop("event_date"),
        raw=raw, alert_topic=alert_topic, late_topic=late_topic)


def store_speeds(spark: SparkSession, speeds: DataFrame, out_dir: str) -> DataFrame:
    return lake.replace_partitions(spark, speeds.withColumn("event_date", utc_date(F.col("event_time"))),
                                   f"{out_dir}/lake/enriched/speed-calculations", "event_date")


def late_reads(reads: DataFrame) -> DataFrame:
    marked = lateness.with_watermark(reads)
    return marked.where(lateness.is_late(marked)).select(*READ_COLUMNS, "watermark")


# Queries over the landed camera tables -------------------------------------------------

def event_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct read with the watermark in force when it arrived."""
    return lateness.with_watermark(camera_reads(spark, data_dir)).select(
        "read_id", "event_time", "arrival_time", "watermark")


def late_event_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads older than the watermark when they arrived; published to the late topic."""
    late = late_reads(camera_reads(spark, data_dir))
    topic = Topic("iot.camera-events.late", path=f"{session.job_dir(spark, 'late_event_split')}/late")
    topic.publish(late_records(late))
    return late


def late_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late reads published to the late-event topic, keyed by plate text; the topic read back."""
    topic = Topic("iot.camera-events.late", path=f"{session.job_dir(spark, 'late_event_publish')}/late")
    topic.publish(late_records(late_reads(camera_reads(spark, data_dir))))
    return topic.read(spark).select("key", "value")


def confidence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reads with confidence at least 0.80."""
    return routing.confident(camera_reads(spark, data_dir)).select(*READ_COLUMNS)


def tumbling_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, confident, plate-bearing reads, first per plate, camera and 5 s bucket."""
    marked = lateness.with_watermark(camera_reads(spark, data_dir))
    admitted = routing.confident(marked.where(~lateness.is_late(marked))).where(F.col("plate_text").isNotNull())
    return routing.tumbling_dedup(admitted).select(*READ_COLUMNS)


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reads located by the registry snapshot."""
    return snapshot_stages(spark, data_dir).located


def unknown_camera_dlq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reads whose camera cannot be located, written to the dead-letter output."""
    dead = snapshot_stages(spark, data_dir).unknown
    path = f"{session.job_dir(spark, 'unknown_camera_dlq')}/dead-letters"
    dead.write.parquet(path)
    return spark.read.parquet(path)


def previous_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located reads with the same plate's previous located read."""
    return snapshot_stages(spark, data_dir).previous.select(
        "read_id", "plate_text", "camera_id", "event_time", "prev_read_id", "prev_camera_id",
        "prev_event_time", "prev_latitude", "prev_longitude")


def stateful_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds between consecutive sightings at different cameras within the state lifetime."""
    return snapshot_stages(spark, data_dir).pair_speeds()


def plate_state_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located reads whose previous sighting had expired: they start a fresh state."""
    return sightings.expired_states(snapshot_stages(spark, data_dir).previous)


def speed_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds of at most 200 mph."""
    return snapshot_stages(spark, data_dir).speeds


def rejection_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected reads and speeds per reason."""
    st = snapshot_stages(spark, data_dir)
    return routing.rejection_counts(st.routed, st.pair_speeds(), sightings.MAX_PLAUSIBLE_MPH)


def traffic_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole traffic job over the landed reads and registry snapshot; its alerts."""
    reads, registry = inputs(spark, data_dir)
    return run_job(spark, reads, registry, session.job_dir(spark, "traffic_speed_alerts")).alerts


def traffic_alerts_registry_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic job locating each read by the registry state in force at its time."""
    reads, registry = inputs(spark, data_dir)
    changes = read_table(spark, data_dir, "registry_changes")
    return run_job(spark, reads, None, session.job_dir(spark, "traffic_alerts_registry_asof"),
                   locate=as_of_locator(registry, changes)).alerts


def alert_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the traffic job published to the alert topic; the topic read back."""
    reads, registry = inputs(spark, data_dir)
    out = run_job(spark, reads, registry, session.job_dir(spark, "alert_publish"))
    return out.alert_topic.read(spark).select("key", "value")


def lake_camera_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw read stored once in the raw table partitioned by UTC event date."""
    reads = camera_reads(spark, data_dir)
    path = f"{session.job_dir(spark, 'lake_camera_events')}/raw/camera-events"
    return lake.append_new(spark, reads.withColumn("event_date", utc_date(F.col("event_time"))),
                           path, ["read_id"], "event_date")


def lake_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic job's windowed speeds stored in the speed table partitioned by UTC date."""
    speeds = snapshot_stages(spark, data_dir).speeds
    return store_speeds(spark, speeds, session.job_dir(spark, "lake_speeds"))


# The raw camera topic -----------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "camera_feed")


def camera_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records decoded into typed reads; malformed ones written to a dead-letter output."""
    decoded = decode.decode_camera_records(_feed(spark, data_dir))
    path = f"{session.job_dir(spark, 'camera_event_decode')}"
    decoded.write.parquet(f"{path}/decoded")
    out = spark.read.parquet(f"{path}/decoded")
    out.where(F.col("status") == "malformed").write.parquet(f"{path}/dead-letters/malformed")
    return out


def camera_feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed raw topic records whose key is not their plate text."""
    feed = _feed(spark, data_dir)
    return decode.key_audit(feed, decode.decode_camera_records(feed))


def traffic_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic job run as a batch straight from the raw camera topic."""
    feed = _feed(spark, data_dir)
    registry = read_table(spark, data_dir, "camera_registry")
    out_dir = session.job_dir(spark, "traffic_feed_backfill")
    decoded = decode.decode_camera_records(feed)
    decoded.write.parquet(f"{out_dir}/work/decoded")
    decoded = spark.read.parquet(f"{out_dir}/work/decoded")
    decoded.where(F.col("status") == "malformed").write.parquet(f"{out_dir}/dead-letters/malformed")
    return run_job(spark, decode.feed_reads(decoded), registry, out_dir).alerts


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw camera topic's records within 7 days of its newest append, kept in date
    partitions so whole expired days are skipped without reading them."""
    from streamlake.operators.retention import retain
    feed = _feed(spark, data_dir)
    return retain(spark, feed, f"{session.job_dir(spark, 'log_retention')}/camera-events-raw")


# Reports over the traffic job's stages --------------------------------------------------

# Relative error of distinct-count sketches: well inside a 5% target.
DISTINCT_RSD = 0.01
# Rank accuracy of quantile sketches: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located reads and approximate distinct plates per segment and UTC hour."""
    return (snapshot_stages(spark, data_dir).located
            .groupBy("road_segment_id", F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("reads"),
                 F.approx_count_distinct("plate_text", DISTINCT_RSD).alias("approx_plates")))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile arrival delay per camera, in seconds."""
    reads = camera_reads(spark, data_dir)
    lag = geo.elapsed_seconds(F.col("event_time"), F.col("arrival_time"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (reads.groupBy("camera_id")
            .agg(F.count(F.lit(1)).alias("reads"), q.alias("_q"))
            .select("camera_id", "reads", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])]))


def camera_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and UTC hour of event time: reads, low-confidence, plate-less and late reads."""
    marked = lateness.with_watermark(camera_reads(spark, data_dir))
    low = F.coalesce(F.col("confidence") < F.lit(routing.MIN_CONFIDENCE), F.lit(True))
    no_plate = F.coalesce(F.col("plate_text") == F.lit(""), F.lit(True))
    return (marked.groupBy("camera_id", F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("reads"), F.count_if(low).alias("low_confidence"),
                 F.count_if(no_plate).alias("no_plate"), F.count_if(lateness.is_late(marked)).alias("late")))


def plate_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plate's last located sighting, unless older than the state lifetime at the end of input."""
    located = snapshot_stages(spark, data_dir).located
    last = located.groupBy("plate_text").agg(
        F.max(F.struct("event_time", "read_id", "camera_id", "latitude", "longitude")).alias("_l"))
    end = located.agg(F.unix_micros(F.max("event_time")).alias("t")).first()["t"]
    if end is None:
        end = 0
    bound = F.timestamp_micros(F.lit(end - sightings.STATE_TTL_SECONDS * 1_000_000))
    return last.where(F.col("_l.event_time") > bound).select(
        "plate_text", F.col("_l.camera_id").alias("last_camera_id"),
        F.col("_l.event_time").alias("last_event_time"), F.col("_l.latitude").alias("last_latitude"),
        F.col("_l.longitude").alias("last_longitude"))


def trips(previous: DataFrame, gap_seconds: int = sightings.STATE_TTL_SECONDS,
          bucket_seconds: int = sightings.PLATE_BUCKET_SECONDS) -> DataFrame:
    """Split each plate's sightings into trips at gaps of ``gap_seconds`` or more."""
    g = sightings.with_gap(previous)
    start = F.col("prev_read_id").isNull() | (F.col("gap_seconds") >= F.lit(float(gap_seconds)))
    marked = running_last(g, ["plate_text"], ["event_time", "read_id"],
                          F.when(start, F.struct("event_time", "read_id", "camera_id")),
                          bucket(F.col("event_time"), bucket_seconds), "_trip")
    order = F.struct("event_time", "read_id")
    return (marked.groupBy("plate_text", F.col("_trip.event_time").alias("trip_start"))
            .agg(F.max("event_time").alias("trip_end"),
                 F.first("_trip.camera_id").alias("first_camera_id"),
                 F.max_by("camera_id", order).alias("last_camera_id"),
                 F.count(F.lit(1)).alias("reads"),
                 F.count_distinct("camera_id").alias("distinct_cameras")))


def plate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per plate: runs of located sightings less than two hours apart."""
    return trips(snapshot_stages(spark, data_dir).previous)


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of at least two reads per (first camera, last camera)."""
    t = plate_trips(spark, data_dir).where(F.col("reads") >= 2)
    return t.groupBy("first_camera_id", "last_camera_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("plate_text").alias("plates"))


def kept_passages(st: Stages) -> DataFrame:
    """Plausible speeds with the previous sighting's camera and the elapsed seconds."""
    return sightings.plausible(st.pair_speeds(keep_prev=True))


def segment_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages, mean seconds and mean speed per ordered camera pair."""
    p = kept_passages(snapshot_stages(spark, data_dir))
    return p.groupBy(F.col("prev_camera_id").alias("from_camera"), F.col("camera_id").alias("to_camera")).agg(
        F.count(F.lit(1)).alias("passages"), F.avg("gap_seconds").alias("avg_seconds"),
        F.avg("speed_mph").alias("avg_speed_mph"))


def camera_transit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cameras grouped into networks linked by direct passages; component is the smallest id."""
    p = kept_passages(snapshot_stages(spark, data_dir))
    edges = p.select(F.col("prev_camera_id").alias("src"), F.col("camera_id").alias("dst")).distinct()
    labels = C.components(spark, edges, session.job_dir(spark, "camera_transit_components"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("camera_id"), "component", "component_size")


# Shortest silence of a camera reported as an outage.
MIN_READ_GAP_SECONDS = 600


def camera_read_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = MIN_READ_GAP_SECONDS) -> DataFrame:
    """Silences of at least ``min_gap_seconds`` after a camera's reads, to find cameras that stopped sending.

    Distinct reads per camera in ``(event_time, read_id)`` order; each pair of
    consecutive reads that far apart is one row. A camera silent until the last
    read of the whole feed has an open gap: ``gap_end`` is null and
    ``gap_seconds`` runs to that last read. A camera's reads are split
    into 5-minute buckets, so a busy camera is not sorted in one task.
    """
    from streamlake.operators.ordering import previous_row
    d = camera_reads(spark, data_dir).select("read_id", "camera_id", "event_time")
    prev = previous_row(d, ["camera_id"], ["event_time", "read_id"], ["event_time"],
                        bucket(F.col("event_time"), sightings.PLATE_BUCKET_SECONDS))
    gap = geo.elapsed_seconds(F.col("prev_event_time"), F.col("event_time"))
    between = prev.select("camera_id", F.col("prev_event_time").alias("gap_start"),
                          F.col("event_time").alias("gap_end"), gap.alias("gap_seconds"))
    last = d.groupBy("camera_id").agg(F.max("event_time").alias("gap_start"))
    feed_end = d.agg(F.max("event_time")).scalar()
    still_open = last.select("camera_id", "gap_start", F.lit(None).cast("timestamp").alias("gap_end"),
                             geo.elapsed_seconds(F.col("gap_start"), feed_end).alias("gap_seconds"))
    return between.unionByName(still_open).where(F.col("gap_seconds") >= F.lit(float(min_gap_seconds)))


def unknown_camera_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-lettered reads per unknown camera id, and whether the changelog names it."""
    st = snapshot_stages(spark, data_dir)
    changed = read_table(spark, data_dir, "registry_changes").select("camera_id").distinct() \
        .withColumn("in_changes", F.lit(True))
    report = st.unknown.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("reads"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return (report.join(reg.sized_broadcast(changed), "camera_id", "left")
            .select("camera_id", "reads", "first_seen", "last_seen",
                    F.coalesce("in_changes", F.lit(False)).alias("in_changes")))


# The camera registry ------------------------------------------------------------------

def _registry_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, data_dir, "camera_registry"), read_table(spark, data_dir, "registry_changes")


def registry_topic(spark: SparkSession, data_dir: str, path: str) -> Topic:
    """The landed registry changes published to their topic."""
    topic = Topic("iot.camera-registry.changes", path=path)
    topic.publish(reg.change_records(read_table(spark, data_dir, "registry_changes")))
    return topic


def registry_change_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry changes published to their keyed topic and read back as typed location changes."""
    session.prepare(spark)
    topic = registry_topic(spark, data_dir, f"{session.job_dir(spark, 'registry_change_source')}/changes")
    return reg.read_changes(topic.read(spark))


def registry_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot from the changelog: latest change per camera, deleted cameras absent."""
    _, changes = _registry_inputs(spark, data_dir)
    return reg.compact(changes).select("camera_id", *reg.LOCATION, "seq", "changed_at")


def registry_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with the changelog upserted, written as the new registry table."""
    registry, changes = _registry_inputs(spark, data_dir)
    path = f"{session.job_dir(spark, 'registry_snapshot_merge')}/camera-registry"
    reg.merge_snapshot(registry, changes).write.parquet(path)
    return spark.read.parquet(path)


def camera_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles between every two located cameras on the same road segment, to check the geometry."""
    registry, _ = _registry_inputs(spark, data_dir)
    return reg.segment_pairs(registry)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every camera state between registry refreshes."""
    registry, changes = _registry_inputs(spark, data_dir)
    return reg.history(registry, changes)


def registry_refresh_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reads located by the registry in force at each read's time."""
    reads, registry = inputs(spark, data_dir)
    changes = read_table(spark, data_dir, "registry_changes")
    st = stages(reads, None, locate=as_of_locator(registry, changes))
    return st.located
