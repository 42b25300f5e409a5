"""Landed Parquet tables, read with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir``.

    Known tables are read with their declared schema, so a file that drifts
    fails at the scan instead of deep inside a job.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = reader.parquet(table_path(data_dir, name))
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """One landed table as a stream of its files, with its declared schema.

    A table is a folder of Parquet files that grows as files land; a table
    landed as a single file is streamed by selecting that file in its folder.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def distinct_reads(reads: DataFrame) -> DataFrame:
    """One row per ``read_id``.

    Landed copies of a read are identical rows, so a hash ``distinct`` over
    all columns (combined on the map side) gives one row per read without the
    sort a keep-first deduplication needs.
    """
    return reads.distinct()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``: a log record landed twice is the same row."""
    return records.distinct()
