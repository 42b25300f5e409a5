"""Speeds from keyed plate state equal the batch job's, however the stream is stopped."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from streamlake.operators import sightings
from streamlake.plans import traffic
from streamlake.streaming import plate_state


def test_restarted_stream_gives_the_batch_speeds(spark, sf_tiny, scratch_dir):
    stages = traffic.snapshot_stages(spark, sf_tiny)
    arrivals = traffic.camera_reads(spark, sf_tiny).select("read_id", "arrival_time")
    located = stages.located.join(arrivals, "read_id").toPandas().sort_values("arrival_time").drop(columns="arrival_time")
    schema, step = stages.located.schema, -(-len(located) // 3)
    for i in range(3):          # each start finds one more file of later arrivals
        spark.createDataFrame(located.iloc[i * step:(i + 1) * step], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/reads")
        plate_state.track(spark.readStream.schema(schema).parquet(f"{scratch_dir}/reads"), f"{scratch_dir}/speeds", f"{scratch_dir}/checkpoint")
    final = F.lit(located.event_time.max().to_pydatetime() - timedelta(seconds=31))
    want = {tuple(r) for r in stages.pair_speeds().where(F.col("event_time") < final).collect()}
    got = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/speeds").where(F.col("event_time") < final).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_order_ties_and_expiry(spark, scratch_dir, request):
    start = datetime(2024, 5, 1, 12)
    made_up = [("c", "P", "cam3", 7190), ("a", "P", "cam1", 0), ("b", "P", "cam2", 0), ("d", "P", "cam1", 7190 + 7200), ("e", "Q", "cam1", 90_000)]
    reads = spark.createDataFrame([(i, p, c, start + timedelta(seconds=s), 40.0, -74.0 + len(i) / 100, "seg") for i, p, c, s in made_up],
                                  "read_id string, plate_text string, camera_id string, event_time timestamp, latitude double, longitude double, road_segment_id string")
    reads.write.parquet(f"{scratch_dir}/reads")
    pairs = plate_state.previous_sightings(spark.readStream.schema(reads.schema).parquet(f"{scratch_dir}/reads"))
    usual = spark.conf.get(plate_state.STORE)
    request.addfinalizer(lambda: spark.conf.set(plate_state.STORE, usual))
    spark.conf.set(plate_state.STORE, plate_state.ROCKSDB)
    plate_state.run_available(pairs.writeStream.format("parquet").option("path", f"{scratch_dir}/pairs").option("checkpointLocation", f"{scratch_dir}/c"))
    found = spark.read.parquet(f"{scratch_dir}/pairs")
    assert {r.read_id: r.prev_read_id for r in found.collect()} == {"a": None, "b": "a", "c": "b", "d": None}
    assert [r.read_id for r in sightings.speeds(found).collect()] == ["c"]


def test_query_gives_the_final_speeds(spark, odd_dir):
    last = traffic.snapshot_stages(spark, odd_dir).located.agg(F.max("event_time")).first()[0]
    final = F.lit(last - timedelta(seconds=31))
    got, want = (sorted(tuple(r) for r in q(spark, odd_dir).where(F.col("event_time") < final).collect())
                 for q in (plate_state.plate_speeds_stream, traffic.stateful_speed))
    assert got == want and want


def test_plates_share_the_calls_for_their_state(spark, scratch_dir, request, monkeypatch):
    monkeypatch.setattr(plate_state, "GROUPS", 4, raising=False)
    usual = spark.conf.get(plate_state.STORE)
    request.addfinalizer(lambda: spark.conf.set(plate_state.STORE, usual))
    spark.conf.set(plate_state.STORE, plate_state.ROCKSDB)
    reads = spark.range(200).selectExpr("id AS read_id", "concat('P', id) AS plate_text", "'cam' AS camera_id", "timestamp_seconds(1000 + id) AS event_time",
                                        "40D AS latitude", "-74D AS longitude", "'seg' AS road_segment_id")
    reads.write.parquet(f"{scratch_dir}/reads")
    pairs = plate_state.previous_sightings(spark.readStream.schema(reads.schema).parquet(f"{scratch_dir}/reads"))
    query = (pairs.writeStream.format("parquet").option("path", f"{scratch_dir}/pairs").option("checkpointLocation", f"{scratch_dir}/c")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) < 50
    assert spark.read.parquet(f"{scratch_dir}/pairs").count() == 169        # those up to 31 seconds before the newest
