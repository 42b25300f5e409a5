"""Schemas of the landed inputs and of the records the jobs exchange."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TX_MESSAGES = StructType([
    StructField("msg_id", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("value", StringType()),
])

LOG_RECORDS = StructType([
    StructField("partition", IntegerType(), False),
    StructField("offset", LongType(), False),
    StructField("timestamp", TimestampType(), False),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

CAMERA_READS = StructType([
    StructField("read_id", LongType(), False),
    StructField("camera_id", StringType(), False),
    StructField("event_time", TimestampType(), False),
    StructField("plate_text", StringType()),
    StructField("confidence", DoubleType()),
    StructField("arrival_time", TimestampType(), False),
])

CAMERA_REGISTRY = StructType([
    StructField("camera_id", StringType(), False),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("road_segment_id", StringType()),
])

REGISTRY_CHANGES = StructType([
    StructField("seq", LongType(), False),
    StructField("camera_id", StringType(), False),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("road_segment_id", StringType()),
    StructField("changed_at", TimestampType(), False),
    StructField("deleted", BooleanType(), False),
])

SPEED_LOG = StructType([
    StructField("plate_text", StringType()),
    StructField("road_segment_id", StringType()),
    StructField("speed_mph", DoubleType()),
    StructField("event_time", TimestampType(), False),
])

TABLE_SCHEMAS = {
    "tx_messages": TX_MESSAGES,
    "tx_fee_messages": TX_MESSAGES,
    "mempool_log": LOG_RECORDS,
    "camera_feed": LOG_RECORDS,
    "camera_reads": CAMERA_READS,
    "camera_registry": CAMERA_REGISTRY,
    "registry_changes": REGISTRY_CHANGES,
    "speed_log": SPEED_LOG,
}

# Columns of a camera read as the traffic job passes it between stages.
READ_COLUMNS = ["read_id", "camera_id", "event_time", "plate_text", "confidence", "arrival_time"]

ALERT_COLUMNS = [
    "alert_id", "road_segment_id", "window_start", "window_end", "avg_speed", "slow_cars", "threshold",
]
