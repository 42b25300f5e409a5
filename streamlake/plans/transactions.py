"""The transaction feed job: admission, enrichment and feed-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake import session
from streamlake.operators import transactions as T
from streamlake.sources import logs
from streamlake.sources.tables import read_table
from streamlake.sources.topics import Topic

# Relative error of the distinct-key sketch: well inside a 5% target.
DISTINCT_KEYS_RSD = 0.01


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "tx_messages")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "mempool_log")


def tx_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit feed messages and publish ``(key, value)`` to the raw transaction log."""
    admitted = T.admit(_messages(spark, data_dir))
    raw_log = Topic("btc-mempool", path=f"{session.job_dir(spark, 'tx_ingest')}/btc-mempool")
    raw_log.publish(admitted)
    return raw_log.read(spark).select("msg_id", "key", "value")


def tx_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw-log record, from the earliest, and publish values unkeyed."""
    enriched = T.enrich(_log(spark, data_dir), keep=["partition", "offset"])
    out = Topic("btc-tx-enriched", path=f"{session.job_dir(spark, 'tx_enrich')}/btc-tx-enriched")
    out.publish(enriched.withColumn("key", F.lit(None).cast("string"))
                .withColumn("value", F.col("value_out")))
    return out.read(spark).select("partition", "offset", "enriched", "tx_hash", "tx_time",
                                  "total_inputs", "total_outputs", "value_out")


def ingest_enrich(messages: DataFrame) -> DataFrame:
    admitted = T.admit(messages)
    return T.enrich(admitted, keep=["msg_id", "key"]).select(
        "msg_id", "key", "tx_hash", "tx_time", "total_inputs", "total_outputs")


def tx_ingest_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed message to enriched record: admission, then enrichment of the admitted text."""
    return ingest_enrich(_messages(spark, data_dir))


def tx_admission_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages per admission outcome."""
    return T.admission_counts(_messages(spark, data_dir))


def tx_passthrough_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-log records per enrichment route."""
    return T.passthrough_counts(_log(spark, data_dir))


def tx_rebroadcast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admitted key: deliveries, distinct texts, first and last receipt."""
    msgs = _messages(spark, data_dir)
    admitted = T.with_admission(msgs).where(F.col("outcome") == "admitted")
    # Rebroadcasts repeat text exactly: count distinct texts by a digest, not the text.
    return (admitted.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_values"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received")))


def _hourly_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _messages(spark, data_dir)
    admitted = T.with_admission(msgs).where(F.col("outcome") == "admitted")
    return T.enrich(admitted, keep=["key", "received_at"]).withColumn(
        "hour_start", F.date_trunc("hour", "received_at"))


def tx_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted transactions per UTC hour, with input and output totals."""
    return (_hourly_admitted(spark, data_dir).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("distinct_keys"),
        F.sum("total_inputs").cast("bigint").alias("inputs"),
        F.sum("total_outputs").cast("bigint").alias("outputs"),
        F.count_if(F.col("tx_time").isNull()).alias("null_time")))


def tx_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct admitted keys per UTC hour (HyperLogLog++ sketch)."""
    msgs = _messages(spark, data_dir)
    admitted = T.with_admission(msgs).where(F.col("outcome") == "admitted")
    return (admitted.groupBy(F.date_trunc("hour", "received_at").alias("hour_start"))
            .agg(F.approx_count_distinct("key", DISTINCT_KEYS_RSD).alias("approx_keys")))


def tx_log_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-log records that admission would not produce or that carry another key."""
    from streamlake.sources.tables import distinct_records
    return T.log_key_audit(distinct_records(_log(spark, data_dir)))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw transaction log from its beginning, each record once, in log order."""
    return logs.replay(_log(spark, data_dir))


def tx_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log as JSON lines, at most 100 records per file, and read it back."""
    path = f"{session.job_dir(spark, 'tx_raw_archive')}/raw"
    return logs.archive(spark, _log(spark, data_dir), path)
