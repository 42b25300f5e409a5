"""Admission and enrichment of unconfirmed-transaction messages.

Admission keeps feed messages that parse to an object with ``op == "utx"`` and a
member ``x.hash``, keys them by that hash and forwards the original text.
Enrichment adds ``tx_hash``, ``tx_time``, ``total_inputs`` and ``total_outputs``
to every record whose ``x`` is an object and passes the rest through unchanged.
Both are a single projection: no shuffle, no Python, and one JSON parse per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.functions import txjson as J

UNCONFIRMED_OP = "utx"

# Admission outcomes in the order they are tested.
ADMISSION_OUTCOMES = ["unparsable", "not_object", "wrong_op", "no_hash", "admitted"]

# Enrichment routes in the order they are tested.
ENRICH_REASONS = ["blank", "unparsable", "not_object", "no_x", "enriched"]


def admission_outcome(v: Column) -> Column:
    """Why a parsed message is or is not admitted (first match wins)."""
    return (F.when(v.isNull(), F.lit("unparsable"))
            .when(~J.is_object(v), F.lit("not_object"))
            .when(F.coalesce(J.as_text(J.member(v, "$.op")) != UNCONFIRMED_OP, F.lit(True)),
                  F.lit("wrong_op"))
            .when(J.member(v, "$.x.hash").isNull(), F.lit("no_hash"))
            .otherwise(F.lit("admitted")))


def with_admission(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``outcome`` and ``key`` (the hash as lenient text, for admitted rows)."""
    parsed = messages.withColumn("_v", J.parse(F.col(value_col)))
    outcome = admission_outcome(F.col("_v"))
    return (parsed.withColumn("outcome", outcome)
            .withColumn("key", F.when(F.col("outcome") == "admitted",
                                      J.lenient_text(J.member(F.col("_v"), "$.x.hash"),
                                                     J.number_text(F.col(value_col), ["x", "hash"]))))
            .drop("_v"))


def admit(messages: DataFrame) -> DataFrame:
    """Admitted messages as ``msg_id, key, value``; the value is the original text."""
    return (with_admission(messages).where(F.col("outcome") == "admitted")
            .select("msg_id", "key", "value"))


def admission_counts(messages: DataFrame) -> DataFrame:
    """Messages per admission outcome (only outcomes that occur)."""
    return (with_admission(messages).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


def enrich_reason(value: Column, v: Column) -> Column:
    return (F.when(J.is_blank(value), F.lit("blank"))
            .when(v.isNull(), F.lit("unparsable"))
            .when(~J.is_object(v), F.lit("not_object"))
            .when(~J.is_object(J.member(v, "$.x")), F.lit("no_x"))
            .otherwise(F.lit("enriched")))


def enrich(records: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Enrich each record; one row out per row in.

    Adds ``enriched``, the four derived fields (NULL when passed through) and
    ``value_out``: the root object with the four fields set, or the original
    text byte for byte when ``x`` is not an object.
    """
    keep = list(records.columns) if keep is None else keep
    v = F.col("_v")
    x = J.member(v, "$.x")
    enriched = J.is_object(x)
    fields = {
        "tx_hash": J.strict_string(J.member(v, "$.x.hash")),
        "tx_time": J.whole_long(J.member(v, "$.x.time")),
        "total_inputs": J.array_length(J.member(v, "$.x.inputs")),
        "total_outputs": J.array_length(J.member(v, "$.x.out")),
    }
    staged = records.select(*keep, F.col(value_col).alias("_value"), J.parse(F.col(value_col)).alias("_v"))
    out = staged.select(
        *keep,
        enriched.alias("enriched"),
        *[F.when(enriched, c).alias(n) for n, c in fields.items()],
        F.when(enriched, J.set_root_fields(v, F.col("_value"), fields)).otherwise(F.col("_value")).alias("value_out"),
    )
    return out.withColumn("tx_time", F.col("tx_time").cast("bigint")) \
        .withColumn("total_inputs", F.col("total_inputs").cast("int")) \
        .withColumn("total_outputs", F.col("total_outputs").cast("int"))


def passthrough_counts(records: DataFrame) -> DataFrame:
    """Records per enrichment route, repeats counted."""
    v = J.parse(F.col("value"))
    return (records.select(enrich_reason(F.col("value"), v).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def log_key_audit(records: DataFrame) -> DataFrame:
    """Log records admission would not produce, or whose key is not the value's hash key."""
    audited = with_admission(records.withColumnRenamed("key", "record_key"))
    problem = (F.when(F.col("outcome") != "admitted", F.lit("not_admissible"))
               .when(~F.col("record_key").eqNullSafe(F.col("key")), F.lit("key_mismatch")))
    return (audited.select("partition", "offset", F.col("record_key").alias("key"),
                           F.col("key").alias("expected_key"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
