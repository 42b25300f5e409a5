"""Event-time watermark in arrival order, and the late-read split.

The watermark in force when a read arrives is the largest event time among
all reads that arrived strictly before it, minus the allowed delay. Every read
advances it, whatever happens to the read afterwards.

A running maximum over the whole feed would sort every read in one task, so
the feed is cut into arrival buckets: each bucket's maximum is taken in
parallel, a running maximum over the bucket maxima (one row per bucket) gives
what earlier buckets contribute, and a running maximum inside each bucket adds
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlake.functions.timecols import bucket

WATERMARK_DELAY_SECONDS = 30
ARRIVAL_BUCKET_SECONDS = 10


def with_watermark(reads: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                   bucket_seconds: int = ARRIVAL_BUCKET_SECONDS, copies: bool = False) -> DataFrame:
    """Add ``watermark``; NULL for the first read in arrival order ``(arrival_time, read_id)``.

    Bucket maxima combine before their shuffle, so only one row per bucket and
    task moves for them; the reads themselves are shuffled once. With ``copies``,
    equal rows are first reduced to one, in that same shuffle.
    """
    b = reads.withColumn("_ab", bucket(F.col("arrival_time"), bucket_seconds))
    if copies:
        b = b.repartition("_ab").distinct()
    inside = Window.partitionBy("_ab").orderBy("arrival_time", "read_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = b.groupBy("_ab").agg(F.max("event_time").alias("_bmax")).select(
        "_ab", F.max("_bmax").over(Window.orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    seen = F.greatest(F.col("_earlier"), F.col("_inside"))
    return (b.withColumn("_inside", F.max("event_time").over(inside)).join(earlier, "_ab")
            .withColumn("watermark", seen - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
            .drop("_ab", "_earlier", "_inside"))


def is_late(watermarked: DataFrame):
    """Late: strictly older than the watermark; a read at the watermark is on time."""
    return F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
