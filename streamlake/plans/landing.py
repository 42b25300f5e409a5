"""Raw camera reads landed hour by hour, and the upkeep of their table."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake import session
from streamlake.plans.traffic import camera_reads
from streamlake.schemas import CAMERA_READS
from streamlake.sources.snapshots import BATCH, Snapshots, Table, hour_of

READS = Table(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CAMERA_READS), time="event_time", part_hours=24)


# Hours whose files are written at the same time.
WRITERS = 8


def raw_reads(spark: SparkSession, root: str) -> Snapshots:
    """The table of raw reads by UTC event date; only compaction merges its files."""
    return Snapshots(spark, root, {"reads": READS}, merge_at=sys.maxsize)


def land_hourly(spark: SparkSession, reads: DataFrame, root: str, work: str) -> None:
    """Add distinct reads in the order of their arrival, one write per hour that holds any.

    An hour's write is too small to keep a cluster busy, so the files of several hours are
    written at once. They are committed one hour after the other.
    """
    arrivals = reads.withColumn("arrived", hour_of("arrival_time"))
    arrivals.repartition("arrived").write.partitionBy("arrived").parquet(f"{work}/arrivals")
    arrivals = spark.read.schema(arrivals.schema).parquet(f"{work}/arrivals")
    hours = [hour for hour, in arrivals.select("arrived").distinct().orderBy("arrived").collect()]
    table = raw_reads(spark, root)
    table.begin_next()
    first = table.batch_id

    def write(number: int) -> list[str]:
        rows = arrivals.where(F.col("arrived") == hours[number])
        return table.write("reads", rows.withColumn(BATCH, F.lit(first + number).cast("bigint")))

    with ThreadPoolExecutor(WRITERS) as pool:
        for files in pool.map(write, range(len(hours))):
            table.begin_next()
            table.enlist("reads", files)
            table.commit()


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, the files that a reader of the hourly landed reads opens before and after compaction."""
    work, reads = session.job_dir(spark, "lake_compaction"), camera_reads(spark, data_dir)
    root = f"{work}/reads"
    land_hourly(spark, reads, root, work)
    before = raw_reads(spark, root).files("reads")
    raw_reads(spark, root).compact("reads")
    table = raw_reads(spark, root)
    after = table.files("reads")
    files = spark.createDataFrame([(hour, n, after[hour]) for hour, n in before.items()],
                                  "hour bigint, files_before bigint, files_after bigint")
    counts = table.read("reads").groupBy("hour", F.col("date").alias("event_date")).agg(F.countDistinct("read_id").alias("reads"))
    return counts.join(F.broadcast(files), "hour").select("event_date", "reads", "files_before", "files_after")
