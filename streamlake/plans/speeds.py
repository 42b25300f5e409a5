"""Congestion detection over the landed speed measurements.

Speeds enter 60-minute segment windows sliding by one minute; a window whose
count of speeds below 80% of its own average reaches ten raises an alert.
Reports on the alerts (hourly rates, merged episodes) and speed quantiles
build on the same windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake import session
from streamlake.functions.timecols import utc_date
from streamlake.operators import windows as W
from streamlake.schemas import ALERT_COLUMNS
from streamlake.sources import lake
from streamlake.sources.tables import read_table

# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return W.landed_speeds(read_table(spark, data_dir, "speed_log"))


def segment_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of speeds per segment and sliding window."""
    return W.window_stats(landed(spark, data_dir)).select(
        "road_segment_id", "window_start", "window_end", "speeds", "speed_sum", "avg_speed")


def slow_car_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment window: the slow threshold and the speeds strictly below it."""
    return W.slow_counts(landed(spark, data_dir)).select(
        "road_segment_id", "window_start", "window_end", "speeds", "avg_speed", "threshold", "slow_cars")


def congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per segment window with at least ten slow speeds."""
    return W.alerts_from_speeds(landed(spark, data_dir))


def speed_vs_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every speed against every window containing it."""
    return W.speed_vs_window(landed(spark, data_dir))


def lake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts merged by ``alert_id`` into the alert table partitioned by the date of ``window_end``."""
    alerts = congestion_alerts(spark, data_dir).withColumn("alert_date", utc_date(F.col("window_end")))
    path = f"{session.job_dir(spark, 'lake_alerts')}/enriched/alerts"
    return lake.upsert(spark, alerts, path, "alert_id", "alert_date").select(*ALERT_COLUMNS, "alert_date")


def alerts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per segment and UTC hour of the window start."""
    return (congestion_alerts(spark, data_dir)
            .groupBy("road_segment_id", F.date_trunc("hour", "window_start").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.max("slow_cars").alias("max_slow_cars"),
                 F.min("threshold").alias("min_threshold")))


def episodes(alerts: DataFrame, slide_minutes: int = W.SLIDE_MINUTES) -> DataFrame:
    """Runs of a segment's alerts whose window starts are consecutive slide steps.

    Alerts number at most one per segment and minute, so ordering each
    segment's alerts stays small whatever the volume of speeds behind them.
    """
    step = F.floor(F.unix_seconds("window_start") / F.lit(60 * slide_minutes)).cast("bigint")
    run = step - F.row_number().over(Window.partitionBy("road_segment_id").orderBy("window_start"))
    return (alerts.withColumn("_run", run)
            .groupBy("road_segment_id", "_run")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"), F.max("slow_cars").alias("max_slow_cars"),
                 F.min("avg_speed").alias("min_avg_speed"))
            .drop("_run"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion episodes: merged runs of alerts in consecutive one-minute windows."""
    return episodes(congestion_alerts(spark, data_dir))


def segment_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 85th-percentile speed per segment and UTC hour."""
    q = F.percentile_approx("speed_mph", [0.5, 0.85], QUANTILE_ACCURACY)
    return (landed(spark, data_dir)
            .groupBy("road_segment_id", F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("speeds"), q.alias("_q"))
            .select("road_segment_id", "hour_start", "speeds",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p85")))


# Hours between a segment hour and the hour it is compared with: the same hour a day earlier.
TREND_LAG_HOURS = 24


def hourly_speeds(speeds: DataFrame) -> DataFrame:
    """Count and mean of speeds per segment and UTC hour."""
    return (speeds.groupBy("road_segment_id", F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("speeds"), F.avg("speed_mph").alias("avg_speed")))


def speed_trend(speeds: DataFrame, lag_hours: int = TREND_LAG_HOURS) -> DataFrame:
    """Each segment hour's mean speed against the same segment ``lag_hours`` earlier.

    Both sides are the hourly aggregate (segments times hours, not speeds), so the
    join shuffles pre-reduced rows; hours without an earlier hour keep NULLs.
    """
    hourly = hourly_speeds(speeds)
    prior = hourly.select(
        "road_segment_id",
        (F.col("hour_start") + F.expr(f"INTERVAL {int(lag_hours)} HOURS")).alias("hour_start"),
        F.col("speeds").alias("prior_speeds"), F.col("avg_speed").alias("prior_avg_speed"))
    return (hourly.join(prior, ["road_segment_id", "hour_start"], "left")
            .select("road_segment_id", "hour_start", "speeds", "avg_speed", "prior_speeds",
                    "prior_avg_speed", (F.col("avg_speed") - F.col("prior_avg_speed")).alias("speed_change")))


def segment_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and UTC hour, the mean speed against the same hour a day earlier,
    to tell lasting slowdowns from single congestion alerts."""
    return speed_trend(landed(spark, data_dir))


# Session setting naming the alert service's HTTP endpoint.
ALERT_ENDPOINT_CONF = "streamlake.alerts.endpoint"


def alert_http_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each congestion alert to the alert service, retrying three times with
    exponential backoff; undelivered alerts go to the dead-letter output.

    The endpoint comes from the session setting ``streamlake.alerts.endpoint``;
    without it every alert is dead-lettered unattempted. Returns one outcome
    row per alert, as written.
    """
    from streamlake.operators import delivery
    from streamlake.plans.traffic import json_value
    records = congestion_alerts(spark, data_dir).select(
        "alert_id", F.col("road_segment_id").alias("key"), json_value(ALERT_COLUMNS).alias("value"))
    endpoint = spark.conf.get(ALERT_ENDPOINT_CONF, None)
    outcomes = (delivery.deliver(records, delivery.http_post(endpoint)) if endpoint
                else delivery.undeliverable(records, "no alert endpoint configured"))
    work = session.job_dir(spark, "alert_http_delivery")
    outcomes.write.parquet(f"{work}/outcomes")
    written = spark.read.parquet(f"{work}/outcomes")
    written.where(F.col("status") == "dead_letter").write.parquet(f"{work}/dead-letters/alerts")
    return written
