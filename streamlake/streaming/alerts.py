"""Congestion detection over a stream of speeds, exact whatever the arrival order.

A window's slow count compares each of its speeds with the window's own
average, so a window is only final once all of its speeds are in. No speed may
be dropped as late, so windows are never closed by a watermark. Instead each
micro-batch lands its speeds and recomputes exactly the windows that hold one
of them. New and changed alerts are stored and published, and alerts that no
longer hold are withdrawn. The work of a batch grows with its own speeds and
their windows, never with the whole table, and ``snapshots`` makes a restart
neither lose nor repeat a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake import session
from streamlake.functions.timecols import bucket
from streamlake.operators import windows as W
from streamlake.plans.traffic import alert_records
from streamlake.schemas import ALERT_COLUMNS
from streamlake.sources.tables import read_table_stream
from streamlake.sources.topics import Topic
from streamlake.streaming.feed import run_available
from streamlake.sources.snapshots import Snapshots, Table, once_per_batch

STEP = "_step"
ALERT_HOURS = 30 * 24
ALERTS = Table("alert_id string, road_segment_id string, window_start timestamp, window_end timestamp, "
               "avg_speed double, slow_cars bigint, threshold double, valid boolean, change string",
               time="window_start", key="alert_id", keep_hours=ALERT_HOURS)
# What each batch did to which alert; avg_speed and slow_cars are null once it is withdrawn.
ALERT_CHANGES = Table("road_segment_id string, window_start timestamp, change string, avg_speed double, slow_cars bigint",
                      time="window_start", keep_hours=ALERT_HOURS)
# Averages this close are equal: the order of summing may change their last digits.
SAME_AVERAGE = 1e-9


def withdrawn_records(alerts: DataFrame) -> DataFrame:
    """Alert-topic records telling that alerts no longer hold."""
    return alerts.select(F.col("road_segment_id").alias("key"),
                         F.to_json(F.struct("alert_id", F.lit(True).alias("withdrawn"))).alias("value"))


def update_alerts(tables: Snapshots, touched: DataFrame, speeds, topic: Topic | None,
                  window_minutes: int = W.WINDOW_MINUTES, slide_minutes: int = W.SLIDE_MINUTES) -> None:
    """Recompute the windows that hold a ``touched`` step and store, publish or withdraw the alerts that change.

    ``touched`` holds ``road_segment_id, _step``; ``speeds(lo)`` gives the current speeds from hour ``lo`` on.
    Speeds and alerts are looked up by blocks of one window length, so no row is spread over a window's steps.
    """
    seconds, n = slide_minutes * 60, W._span(window_minutes, slide_minutes)
    first = touched.agg(F.min(STEP)).first()[0]
    if first is None:
        return
    lo = (first - n) * seconds // 3600
    block = F.floor(F.col(STEP) / n)
    needed = touched.select("road_segment_id", block.alias("_block")).distinct().select(
        "road_segment_id", F.explode(F.sequence(F.col("_block") - 1, F.col("_block") + 1)).alias("_block")).distinct()
    wins = touched.select(F.col("road_segment_id").alias("_segment"), F.col(STEP).alias("_touched"),
                          F.explode(F.sequence(block - 1, block)).alias("_starts"))

    def recomputed(alerts: DataFrame) -> DataFrame:
        w = bucket(F.col("window_start"), seconds)
        return alerts.join(wins, (F.col("road_segment_id") == F.col("_segment")) & (F.floor(w / n) == F.col("_starts"))
                           & F.col("_touched").between(w, w + F.lit(n - 1)), "left_semi").select(*ALERT_COLUMNS)

    inputs = speeds(lo).withColumn("_block", F.floor(bucket(F.col("event_time"), seconds) / n)).join(
        needed, ["road_segment_id", "_block"], "left_semi").drop("_block")
    now = recomputed(W.alerts_from_speeds(inputs, window_minutes, slide_minutes))
    before = recomputed(tables.current("alerts", lo)).select("alert_id", F.struct(*ALERT_COLUMNS).alias("before"))
    both = now.select("alert_id", F.struct(*ALERT_COLUMNS).alias("now")).join(before, "alert_id", "full_outer")
    same = ((F.col("now.slow_cars") == F.col("before.slow_cars"))
            & (F.abs(F.col("now.avg_speed") - F.col("before.avg_speed")) <= SAME_AVERAGE * F.abs("before.avg_speed")))
    change = F.when(F.col("now").isNull(), "withdrawn").when(F.col("before").isNull(), "new").otherwise("updated")
    changed = both.where(~F.coalesce(same, F.lit(False))).select(
        F.coalesce("now", "before").alias("alert"), F.col("now").isNotNull().alias("valid"), change.alias("change"))
    stored = tables.add("alerts", changed.select("alert.*", "valid", "change"))
    if "alert-changes" in tables.tables:
        tables.add("alert-changes", stored.select("road_segment_id", "window_start", "change", *[
            F.when(F.col("valid"), F.col(c)).alias(c) for c in ("avg_speed", "slow_cars")]))
    if topic is not None:
        topic.publish(alert_records(stored.where("valid")))
        topic.publish(withdrawn_records(stored.where("NOT valid")))


class WindowRecompute:
    """``foreachBatch`` function keeping the alert table of a speed stream exact."""

    def __init__(self, spark: SparkSession, out_dir: str, alert_topic: Topic | None = None,
                 window_minutes: int = W.WINDOW_MINUTES, slide_minutes: int = W.SLIDE_MINUTES):
        self.tables = Snapshots(spark, out_dir, {
            "speeds": Table("road_segment_id string, speed_mph double, event_time timestamp", time="event_time"), "alerts": ALERTS})
        self.alert_topic = alert_topic
        self.minutes = window_minutes, slide_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        once_per_batch(self.tables, lambda: self.apply(batch), batch_id)

    def apply(self, batch: DataFrame) -> None:
        mine = self.tables.add("speeds", W.landed_speeds(batch))
        touched = mine.select("road_segment_id", bucket(F.col("event_time"), self.minutes[1] * 60).alias(STEP)).distinct()
        update_alerts(self.tables, touched, lambda lo: self.tables.read("speeds", lo), self.alert_topic, *self.minutes)

    def current_alerts(self) -> DataFrame:
        return self.tables.current("alerts").select(*ALERT_COLUMNS)


def detect(speeds: DataFrame, out_dir: str, checkpoint: str, alert_topic: Topic | None = None,
           every: str | None = None) -> WindowRecompute:
    """Run congestion detection over a speed stream until its input is drained, or for good with ``every``."""
    job = WindowRecompute(speeds.sparkSession, out_dir, alert_topic)
    run_available(speeds.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint), every)
    return job


def congestion_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion detection over the landed speeds read as a checkpointed stream."""
    session.prepare(spark)
    work = session.job_dir(spark, "congestion_alerts_stream")
    topic = Topic("iot.traffic.alerts", path=f"{work}/topics/iot.traffic.alerts")
    return detect(read_table_stream(spark, data_dir, "speed_log"), f"{work}/state", f"{work}/checkpoint", topic).current_alerts()
