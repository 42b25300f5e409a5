"""Time-based retention of a landed log, applied by whole date partitions.

Only records inside the retained window are written, once each, to a table
partitioned by the UTC date of their append time. Days that expired since an
earlier run are pruned without being read; only the boundary day is filtered
row by row. Stored files are never deleted here: dropping expired partitions
from storage is left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.sources import lake
from streamlake.sources.tables import distinct_records

RETENTION_SECONDS = 7 * 24 * 3600
DATE_COL = "append_date"


def retention_bound_micros(records: DataFrame, seconds: int = RETENTION_SECONDS) -> int | None:
    """The oldest retained append time in epoch microseconds: newest ``timestamp`` minus ``seconds``."""
    newest = records.agg(F.unix_micros(F.max("timestamp")).alias("as_of")).first()["as_of"]
    return None if newest is None else newest - seconds * 1_000_000


def retain(spark: SparkSession, records: DataFrame, path: str, seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Write each distinct record inside the window once under ``path`` by append date; return the retained ones."""
    dated = records.withColumn(DATE_COL, F.to_date("timestamp"))
    stored = lake.read_existing(spark, path, dated.schema)
    bounds = [retention_bound_micros(t, seconds) for t in (dated, stored) if t is not None]
    bound = F.timestamp_micros(F.lit(max((b for b in bounds if b is not None), default=0)))
    inside = (F.col(DATE_COL) >= F.to_date(bound)) & (F.col("timestamp") >= bound)
    kept = lake.append_new(spark, distinct_records(dated.where(inside)), path, ["partition", "offset"], DATE_COL)
    return kept.where(inside).select(*records.columns)
