"""The traffic stream with a refreshing registry: its outputs, and the files that its batches open."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import diff
from streamlake import session
from streamlake.operators import decode, routing, sightings
from streamlake.plans import traffic
from streamlake.sources.tables import read_table
from streamlake.sources.snapshots import Snapshots, Table

START = datetime(2024, 5, 1, 12)


def batch_outcomes(spark, data_dir):
    """Every record's outcome by the batch job's stages over the whole topic."""
    decoded = decode.decode_camera_records(read_table(spark, data_dir, "camera_feed"))
    order = Window.orderBy("arrival_time", "partition", "offset")
    records = decoded.where("status = 'ok'").select("partition", "offset", F.row_number().over(order).alias("read_id"))
    locate = traffic.as_of_locator(read_table(spark, data_dir, "camera_registry"), read_table(spark, data_dir, "registry_changes"))
    stages = traffic.stages(decode.feed_reads(decoded), None, locate=locate)
    pairs = stages.pair_speeds()
    found = records.join(stages.routed, "read_id").join(pairs.select("read_id", "speed_mph"), "read_id", "left").select(
        "partition", "offset", F.when(F.col("speed_mph") > 200, "over_speed").when(F.col("speed_mph").isNotNull(), "speed")
        .otherwise(F.col("route")).alias("outcome"), "road_segment_id", "speed_mph")
    bad = decoded.where("status != 'ok'").select("partition", "offset", F.lit("malformed").alias("outcome"))
    return found.unionByName(bad, allowMissingColumns=True), routing.rejection_counts(stages.routed, pairs, sightings.MAX_PLAUSIBLE_MPH)


def test_files_stay_few_however_long_a_stream_runs(spark, scratch_dir):
    session.prepare(spark)
    tables = {"log": Table("id int, at timestamp, valid boolean", time="at", key="id", keep_hours=2), "all": Table("id int")}
    opened = []
    for batch_id in range(14):
        job = Snapshots(spark, scratch_dir, tables, merge_at=3)         # as after a restart
        assert job.begin(batch_id)
        opened.append(len(job.live))
        rows = spark.createDataFrame([(batch_id, START, True), (0, START, batch_id < 9)], "id int, at timestamp, valid boolean")
        job.add("log", rows)
        job.add("all", rows.select("id"))
        assert job.read("log", before=True).where(F.col("batch_id") == batch_id).count() == 0
        job.commit()
    assert max(opened) <= 2 * 3 and not Snapshots(spark, scratch_dir, tables).begin(13)
    job = Snapshots(spark, scratch_dir, tables)
    assert sorted(r.id for r in job.current("log").collect()) == list(range(1, 14))
    assert job.read("all").count() == 28
    job.begin(14)
    job.add("log", spark.createDataFrame([(99, START + timedelta(hours=3), True)], "id int, at timestamp, valid boolean"))
    job.commit()
    assert [r.id for r in job.current("log").collect()] == [99]


def test_a_failed_batch_leaves_nothing_behind(spark, scratch_dir):
    tables = {"log": Table("id int")}
    job = Snapshots(spark, scratch_dir, tables)
    job.begin(0)
    job.add("log", spark.range(3).selectExpr("CAST(id AS INT) AS id"))      # stopped before its commit
    job.begin(0)
    job.add("log", spark.range(2).selectExpr("CAST(id AS INT) AS id"))
    job.commit()
    assert Snapshots(spark, scratch_dir, tables).read("log").count() == 2
    with pytest.raises(RuntimeError):
        Snapshots(spark, scratch_dir, tables).begin(7)
