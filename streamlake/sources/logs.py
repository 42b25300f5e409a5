"""Landed topic logs read in log order, and JSON-lines archives of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from streamlake.operators.ordering import positions
from streamlake.sources.tables import distinct_records

# Offsets per ordering bucket when numbering a partition's records.
OFFSET_BUCKET = 1 << 16

ARCHIVE_RECORDS_PER_FILE = 100


def replay(records: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Each landed record once, numbered from 1 within its partition in offset order."""
    distinct = distinct_records(records)
    numbered = positions(distinct, ["partition"], ["offset"],
                         F.floor(F.col("offset") / F.lit(offset_bucket)))
    return numbered.select("partition", "offset", "position", "timestamp", "key", "value")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("partition INT, offset BIGINT, value STRING").json(path)


def archive(spark: SparkSession, records: DataFrame, path: str,
            records_per_file: int = ARCHIVE_RECORDS_PER_FILE) -> DataFrame:
    """Append records not yet in the JSON-lines archive at ``path``; return the archive.

    Each (partition, offset) is archived once, so rerunning over the same log
    adds nothing. Files hold at most ``records_per_file`` records.
    """
    todo = distinct_records(records).select("partition", "offset", "value")
    try:
        done = read_archive(spark, path).select("partition", "offset")
        done.limit(1).count()
        todo = todo.join(done, ["partition", "offset"], "left_anti")
    except AnalysisException:
        pass
    (todo.write.mode("append").option("maxRecordsPerFile", records_per_file)
     .option("ignoreNullFields", "false").json(path))
    return read_archive(spark, path)
