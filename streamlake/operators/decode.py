"""Decoding raw camera topic records into typed reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.functions import txjson as J
from streamlake.functions.timecols import bucket
from streamlake.operators.ordering import positions
from streamlake.sources.tables import distinct_records

# JSON string literals, to blank out before checking the text's shape.
# Possessive, so that a long string takes no stack.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# JSON white space around a value.
JSON_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
# An ISO-8601 instant with a Z or numeric offset and an optional fraction.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _single_object(value: Column) -> Column:
    """True when the text is one object with only JSON white space around it.

    With string literals blanked, the object's braces are all the text's braces;
    it is the whole text when its opening brace is first, and the brace depth
    first returns to zero at the text's last character. The depth scan runs only
    for nested objects, so any nesting depth is judged.
    """
    text = F.regexp_replace(F.regexp_replace(value, JSON_STRING, '""'), JSON_SPACE, "")
    braces = F.regexp_replace(text, r"[^{}]", "")
    steps = F.transform(F.split(braces, ""), lambda c: F.when(c == "{", 1).otherwise(-1))
    first_close = F.aggregate(
        steps, F.struct(F.lit(0).alias("depth"), F.lit(0).alias("seen"), F.lit(-1).alias("at")),
        lambda acc, step: F.struct(
            (acc["depth"] + step).alias("depth"),
            (acc["seen"] + 1).alias("seen"),
            F.when((acc["at"] < 0) & (acc["depth"] + step == 0), acc["seen"])
            .otherwise(acc["at"]).alias("at")))["at"]
    shaped = text.startswith("{") & text.endswith("}")
    return shaped & (F.when(braces == "{}", True)
                     .otherwise(first_close == F.length(braces) - 1))


def decode_camera_records(records: DataFrame) -> DataFrame:
    """One row per distinct ``(partition, offset)``: ``status`` "ok" with typed
    columns, or "malformed" with them NULL. ``raw_value`` keeps the text."""
    distinct = distinct_records(records)
    v = F.col("_v")
    cam, ts, plate, conf = (J.member(v, f"$.{n}") for n in
                            ("camera_id", "event_time", "plate_text", "confidence"))
    ts_text = J.as_text(ts)
    event_time = F.when((J.kind(ts) == "STRING") & ts_text.rlike(ISO_INSTANT),
                        F.try_to_timestamp(ts_text))
    ok = (J.is_object(v) & _single_object(F.col("value"))
          & (J.kind(cam) == "STRING") & (J.kind(plate) == "STRING")
          & J.kind(conf).rlike(J.NUMBER_KIND) & event_time.isNotNull())
    staged = distinct.withColumn("_v", J.parse(F.col("value")))
    decoded = staged.select(
        "partition", "offset",
        F.when(ok, "ok").otherwise("malformed").alias("status"),
        F.when(ok, J.as_text(cam)).alias("camera_id"),
        F.when(ok, event_time).alias("event_time"),
        F.when(ok, J.as_text(plate)).alias("plate_text"),
        F.when(ok, F.try_variant_get(conf, "$", "double")).alias("confidence"),
        F.when(ok, F.col("timestamp")).alias("arrival_time"),
        F.col("value").alias("raw_value"),
    )
    return decoded.withColumn("status", F.coalesce("status", F.lit("malformed")))


def feed_reads(decoded: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Well-formed decoded records as camera reads.

    ``read_id`` is the record's rank in arrival order ``(timestamp, partition,
    offset)``, numbered per arrival bucket and offset by the counts of earlier
    buckets, so no single task sorts the whole feed.
    """
    ok = decoded.where(F.col("status") == "ok")
    ranked = positions(ok, [], ["arrival_time", "partition", "offset"],
                       bucket(F.col("arrival_time"), bucket_seconds), name="read_id")
    return ranked.select("read_id", "camera_id", "event_time", "plate_text", "confidence", "arrival_time")


def key_audit(records: DataFrame, decoded: DataFrame) -> DataFrame:
    """Well-formed records whose record key is not their plate text."""
    keys = distinct_records(records).select("partition", "offset", "key")
    return (decoded.where(F.col("status") == "ok").join(keys, ["partition", "offset"])
            .where(~F.col("key").eqNullSafe(F.col("plate_text")))
            .select("partition", "offset", "key", "plate_text"))
