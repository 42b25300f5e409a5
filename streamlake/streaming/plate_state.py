"""Vehicle speeds from a stream of located reads, with state kept per plate.

A plate's state is its last sighting and the reads that still wait for earlier ones.
A timer fires once the watermark has passed the first waiting read. From then on no
earlier read can come, so the waiting reads up to the watermark are paired in order of
``(event_time, read_id)``. A plate unseen for the state lifetime is forgotten, with no
output. Speeds thus appear when they are final, and reads within ``DELAY`` of the newest
one are still waiting when a stream stops; it goes on with them after a restart.

Plates are dealt by hash into ``GROUPS`` groups, which store their plates' states together
and pair their reads at once, so the work per plate is a few rows and not a call each. A
group keeps its reads of one micro-batch and of the last ``DELAY`` at most, so the batch
size set on the source bounds the memory it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from streamlake import session
from streamlake.operators import sightings
from streamlake.plans.traffic import snapshot_stages
from streamlake.streaming.feed import run_available

# A read is on time up to and including 30 seconds behind the newest, but a stream drops
# reads that equal its watermark.
DELAY = "31 seconds"
STORE = "spark.sql.streaming.stateStore.providerClass"
# The only state store that has timers.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SIGHTING = "at bigint, read_id {id}, camera_id string, latitude double, longitude double, road_segment_id string"
FIELDS = ["at", "read_id", "camera_id", "latitude", "longitude", "road_segment_id"]
GROUPS = 1024


def packed(reads: pd.DataFrame) -> tuple[bytes]:
    table, out = pa.Table.from_pandas(reads, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    return (out.getvalue().to_pybytes(),)


def unpacked(state: tuple) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(state[0])).read_pandas()


class PlateState(StatefulProcessor):
    """Gives each read of a group of plates with its plate's sighting before it; ``at`` is in microseconds."""

    def __init__(self, ttl_seconds: int):
        self.ttl = ttl_seconds * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "reads binary")            # one sighting a plate
        self.waiting = handle.getListState("waiting", "reads binary")

    def wake(self, at: int) -> None:
        """Keep one timer, at the earliest time at which there is something to do."""
        due, timers = -(-int(at) // 1000), list(self.handle.listTimers())
        if not timers or due < min(timers):
            for timer in timers:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(due)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        reads = pd.concat([r[["plate_text", *FIELDS]] for r in rows], ignore_index=True)
        self.waiting.appendList([packed(reads)])
        self.wake(reads["at"].min())
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        none = pd.DataFrame({c: [] for c in ["plate_text", *FIELDS]}).astype({"at": "int64"})
        reads = pd.concat([unpacked(r) for r in self.waiting.get()], ignore_index=True) if self.waiting.exists() else none
        last = unpacked(self.last.get()) if self.last.exists() else none
        ready, later = reads[reads["at"] <= passed].sort_values(["at", "read_id"]), reads[reads["at"] > passed]
        # The last sighting of a plate stays before its reads, whose order the stable sort keeps.
        seen = pd.concat([part for part in (last, ready) if len(part)] or [none], ignore_index=True).sort_values("plate_text", kind="stable")
        alive = seen["plate_text"].eq(seen["plate_text"].shift()) & seen["at"].diff().lt(self.ttl)
        before = seen[FIELDS[:5]].astype(object).shift()[alive].add_prefix("prev_")
        pairs = seen.join(before)[seen.index >= len(last)]

        self.handle.deleteTimer(expiredTimerInfo.getExpiryTimeInMs())
        self.waiting.put([packed(later)]) if len(later) else self.waiting.clear()
        known = seen.drop_duplicates("plate_text", keep="last")
        known = known[known["at"] + self.ttl > passed]
        self.last.update(packed(known)) if len(known) else self.last.clear()
        if len(later) or len(known):
            self.wake(later["at"].min() if len(later) else known["at"].max() + self.ttl)
        return iter([pairs] if len(pairs) else [])

    def close(self) -> None:
        pass


def previous_sightings(located: DataFrame, ttl_seconds: int = sightings.STATE_TTL_SECONDS) -> DataFrame:
    """Streamed located reads, each with the plate's sighting before it (``prev_*``) unless that has expired."""
    sighting = SIGHTING.format(id=dict(located.dtypes)["read_id"])
    before = ", ".join(f"prev_{field}" for field in sighting.split(", ")[:5])
    given = located.withWatermark("event_time", DELAY).withColumn("at", F.unix_micros("event_time"))
    pairs = given.select(F.pmod(F.xxhash64("plate_text"), F.lit(GROUPS)).alias("plates"), "plate_text", "event_time", *FIELDS).groupBy(
        "plates").transformWithStateInPandas(PlateState(ttl_seconds), f"plate_text string, {sighting}, {before}", "append", "eventTime")
    return pairs.withColumns({"event_time": F.timestamp_micros("at"), "prev_event_time": F.timestamp_micros("prev_at")}).drop("at", "prev_at")


def track(located: DataFrame, out: str, checkpoint: str, every: str | None = None) -> None:
    """Add the speeds of streamed located reads to the Parquet folder ``out`` as they become final.

    Drains the input, or runs on with ``every``, such as ``"60 seconds"``.
    """
    spark = located.sparkSession
    speeds = sightings.speeds(previous_sightings(located))
    usual = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        run_available(speeds.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint), every)
    finally:
        spark.conf.set(STORE, usual)


def plate_speeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds between consecutive sightings, from state kept per plate: those final at the end of the reads."""
    work = session.job_dir(spark, "plate_speeds_stream")
    stages = snapshot_stages(spark, data_dir)
    stages.located.write.parquet(f"{work}/located")
    located = spark.readStream.schema(stages.located.schema).parquet(f"{work}/located")
    track(located, f"{work}/speeds", f"{work}/checkpoint")
    return spark.read.schema(stages.pair_speeds().schema).parquet(f"{work}/speeds")
