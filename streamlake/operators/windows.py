"""Sliding 60-minute segment windows over speeds, slow counts and congestion alerts.

Windows are ``[start, start + size)`` with ``start`` on every whole slide step
(UTC epoch aligned), so each speed falls in ``size / slide`` windows.

* Counts and sums decompose: speeds are first reduced to one row per segment
  and slide step, then each of those rows is spread to the windows covering it.
  The spread touches only the reduced rows, never the speeds.
* The slow count does not decompose: it compares each speed with its window's
  own average. Time is cut into blocks of one window length, and the windows that
  reach into a block (fewer than two lengths of them) form one row, which is joined
  to the block's speeds. Each speed takes its own windows from that row; they are
  counted on the fly by a partial aggregation, so speeds are shuffled once and no
  window's speeds are collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.functions.timecols import alert_id, bucket, bucket_start

WINDOW_MINUTES = 60
SLIDE_MINUTES = 1
SLOW_FACTOR = 0.80
MIN_SLOW_CARS = 10
MAX_PLAUSIBLE_MPH = 200.0


def landed_speeds(speed_log: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Speeds that enter windows: segment and speed present, at most ``max_mph``."""
    return speed_log.where(F.col("road_segment_id").isNotNull() & F.col("speed_mph").isNotNull()
                           & (F.col("speed_mph") <= F.lit(max_mph)))


def _steps(speeds: DataFrame, slide_minutes: int) -> DataFrame:
    return speeds.withColumn("_step", bucket(F.col("event_time"), slide_minutes * 60))


def _span(window_minutes: int, slide_minutes: int) -> int:
    if window_minutes % slide_minutes:
        raise ValueError("the window size must be a whole number of slides")
    return window_minutes // slide_minutes


def window_stats(speeds: DataFrame, window_minutes: int = WINDOW_MINUTES,
                 slide_minutes: int = SLIDE_MINUTES) -> DataFrame:
    """``road_segment_id, window_start, window_end, speeds, speed_sum, avg_speed``
    for every window holding at least one speed."""
    n = _span(window_minutes, slide_minutes)
    per_step = (_steps(speeds, slide_minutes).groupBy("road_segment_id", "_step")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("speed_mph").alias("_s")))
    # With a segment's neighbouring steps in one task, most of a window is summed before the next shuffle.
    per_step = per_step.repartition("road_segment_id", F.floor(F.col("_step") / n))
    spread = per_step.select("road_segment_id", "_n", "_s",
                             F.explode(F.sequence(F.col("_step") - F.lit(n - 1), F.col("_step"))).alias("_w"))
    stats = spread.groupBy("road_segment_id", "_w").agg(
        F.sum("_n").alias("speeds"), F.sum("_s").alias("speed_sum"))
    return stats.select(
        "road_segment_id",
        bucket_start(F.col("_w"), slide_minutes * 60).alias("window_start"),
        bucket_start(F.col("_w") + F.lit(n), slide_minutes * 60).alias("window_end"),
        F.col("speeds").cast("bigint").alias("speeds"),
        "speed_sum",
        (F.col("speed_sum") / F.col("speeds")).alias("avg_speed"),
        F.col("_w").alias("_w"),
    )


def _with_windows(speeds: DataFrame, stats: DataFrame, cols: list[str], n: int, slide_minutes: int) -> DataFrame:
    """Each speed once for every window that contains it, with the window's ``_w`` and ``cols``.

    The row of a block's windows unfolds only after the join, where a size estimate
    can't take it for small, so neither side may be broadcast.
    """
    step = F.col("_step")
    reached = F.sequence(F.floor(F.col("_w") / n), F.floor((F.col("_w") + F.lit(n - 1)) / n))
    blocks = (stats.select("road_segment_id", F.struct("_w", *cols).alias("_window"), F.explode(reached).alias("_block"))
              .groupBy("road_segment_id", "_block").agg(F.sort_array(F.collect_list("_window")).alias("_windows")))
    joined = (_steps(speeds, slide_minutes).withColumn("_block", F.floor(step / n))
              .join(blocks.hint("merge"), ["road_segment_id", "_block"]))
    # The speed itself is in all n windows up to its step, so none of them is missing from the row.
    own = F.slice("_windows", F.array_position(F.col("_windows._w"), step - F.lit(n - 1)).cast("int"), n)
    return joined.select("road_segment_id", *[c for c in speeds.columns if c != "road_segment_id"], F.inline(own))


def slow_counts(speeds: DataFrame, window_minutes: int = WINDOW_MINUTES, slide_minutes: int = SLIDE_MINUTES,
                slow_factor: float = SLOW_FACTOR) -> DataFrame:
    """Window stats with ``threshold = avg_speed * slow_factor`` and ``slow_cars``,
    the window's speeds strictly below the threshold."""
    n = _span(window_minutes, slide_minutes)
    stats = window_stats(speeds, window_minutes, slide_minutes).withColumn(
        "threshold", F.col("avg_speed") * F.lit(slow_factor))
    slow = (_with_windows(speeds.select("road_segment_id", "event_time", "speed_mph"), stats, ["threshold"], n, slide_minutes)
            .groupBy("road_segment_id", "_w")
            .agg(F.count_if(F.col("speed_mph") < F.col("threshold")).alias("slow_cars")))
    return stats.join(slow, ["road_segment_id", "_w"]).select(
        "road_segment_id", "window_start", "window_end", "speeds", "speed_sum", "avg_speed",
        "threshold", "slow_cars")


def congestion_alerts(slow: DataFrame, min_slow_cars: int = MIN_SLOW_CARS) -> DataFrame:
    """One alert per window with at least ``min_slow_cars`` slow speeds."""
    return slow.where(F.col("slow_cars") >= F.lit(min_slow_cars)).select(
        alert_id(F.col("road_segment_id"), F.col("window_start")).alias("alert_id"),
        "road_segment_id", "window_start", "window_end", "avg_speed", "slow_cars", "threshold")


def alerts_from_speeds(speeds: DataFrame, window_minutes: int = WINDOW_MINUTES,
                       slide_minutes: int = SLIDE_MINUTES, slow_factor: float = SLOW_FACTOR,
                       min_slow_cars: int = MIN_SLOW_CARS) -> DataFrame:
    return congestion_alerts(slow_counts(speeds, window_minutes, slide_minutes, slow_factor), min_slow_cars)


def speed_vs_window(speeds: DataFrame, window_minutes: int = WINDOW_MINUTES,
                    slide_minutes: int = SLIDE_MINUTES, slow_factor: float = SLOW_FACTOR) -> DataFrame:
    """Every speed against every window containing it, flagged slow against that window."""
    n = _span(window_minutes, slide_minutes)
    stats = window_stats(speeds, window_minutes, slide_minutes).withColumnRenamed("avg_speed", "window_avg")
    return (_with_windows(speeds, stats, ["window_start", "window_avg"], n, slide_minutes)
            .select("road_segment_id", "window_start", "plate_text", "event_time", "speed_mph", "window_avg",
                    (F.col("speed_mph") < F.col("window_avg") * F.lit(slow_factor)).alias("is_slow")))
