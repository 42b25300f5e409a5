"""Date-partitioned lake tables written idempotently without deleting data.

Four write modes:

* ``append_new`` appends only rows whose key the table does not hold yet. The
  anti-join against existing rows also joins on the partition column, so
  dynamic partition pruning reads only the partitions being written.
* ``replace_partitions`` writes a new version of every partition the rows fall
  in; ``read_partitions`` reads each partition's newest version.
* ``replace_table`` writes a new version of the whole table.
* ``upsert`` appends a new version of each row; ``read_latest`` resolves the
  table to the newest version per key (merge on read).

Tables are read back with the schema they were written with, so one that holds
no rows yet reads as empty.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_COL = "_version"


def read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None while the path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition_col: str) -> DataFrame:
    """Append rows whose ``keys`` are not stored yet, partitioned by ``partition_col``.

    Rows equal in ``keys`` must be copies of one row: they are stored once by
    a hash ``distinct``.
    """
    todo = rows.distinct()
    existing = read_existing(spark, path, rows.schema)
    if existing is not None:
        todo = todo.join(existing.select(partition_col, *keys), [partition_col, *keys], "left_anti")
    todo.write.mode("append").partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def new_version() -> str:
    """A text that sorts after those of earlier writes."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Store ``rows`` in place of what their partitions held before; other partitions stay."""
    versioned = rows.withColumn(VERSION_COL, F.lit(new_version()))
    versioned.write.mode("append").partitionBy(partition_col, VERSION_COL).parquet(path)
    return read_partitions(spark, path, versioned.schema, partition_col)


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> DataFrame:
    """The newest version of each partition."""
    table = spark.read.schema(schema).parquet(path)
    newest = table.groupBy(partition_col).agg(F.max(VERSION_COL).alias(VERSION_COL))
    same = [table[c].eqNullSafe(newest[c]) for c in (partition_col, VERSION_COL)]
    return table.join(newest, same[0] & same[1], "left_semi").drop(VERSION_COL)


def replace_table(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> tuple[DataFrame | None, DataFrame]:
    """Store ``rows`` in place of the whole table; return what it held before, if it existed, and what it holds now."""
    version = new_version()
    versioned = rows.withColumn(VERSION_COL, F.lit(version))
    stored = read_existing(spark, path, versioned.schema)
    last = stored.agg(F.max(VERSION_COL)).first()[0] if stored is not None else None
    versioned.write.mode("append").partitionBy(VERSION_COL, partition_col).parquet(path)
    now = spark.read.schema(versioned.schema).parquet(path).where(F.col(VERSION_COL) == version).drop(VERSION_COL)
    return None if last is None else stored.where(F.col(VERSION_COL) == last).drop(VERSION_COL), now


def upsert(spark: SparkSession, rows: DataFrame, path: str, key: str, partition_col: str) -> DataFrame:
    """Write a new version of each row; earlier versions of a key are superseded."""
    versioned = rows.dropDuplicates([key]).withColumn(VERSION_COL, F.lit(new_version()))
    versioned.write.mode("append").partitionBy(partition_col).parquet(path)
    return read_latest(spark, path, versioned.schema, key)


def read_latest(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """The newest version of each key."""
    table = spark.read.schema(schema).parquet(path)
    cols = [c for c in table.columns if c not in (key, VERSION_COL)]
    latest = table.groupBy(key).agg(F.max(F.struct(VERSION_COL, *cols)).alias("_r"))
    return latest.select(key, *[F.col("_r")[c].alias(c) for c in cols])
