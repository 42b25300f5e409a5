"""Jobs over input that raises no alert, holds no read, or holds unusual texts."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import same, spark_rows
from streamlake import schemas, session
from streamlake.operators import decode, retention, transactions
from streamlake.plans import landing, ledger, traffic
from streamlake.sources import lake
from streamlake.sources.tables import read_table
from streamlake.streaming.plate_state import plate_speeds_stream

START = datetime(2024, 5, 1, 12)
RECORD = '{{"camera_id": "{}", "event_time": "{}Z", "plate_text": "{}", "confidence": 0.9, "note": "{}"}}'


def records(spark, rows):
    """Made-up topic records: ``partition, offset, seconds after the start, value``."""
    schema = "partition int, offset bigint, timestamp timestamp, value string, key string"
    return spark.createDataFrame([(p, o, START + timedelta(seconds=s), v, "k") for p, o, s, v in rows], schema)


def seen(camera, seconds, plate="AB1", note=""):
    return RECORD.format(camera, (START + timedelta(seconds=seconds)).isoformat(), plate, note)


@pytest.fixture()
def registry(spark, sf_tiny):
    session.prepare(spark)
    return read_table(spark, sf_tiny, "camera_registry")


def test_traffic_job_without_alerts_runs_twice(spark, registry, scratch_dir):
    reads = spark.createDataFrame([], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLE_SCHEMAS["camera_reads"]))
    for _ in range(2):
        out = traffic.run_job(spark, reads, registry, scratch_dir)
        assert out.alerts.count() == out.speeds.count() == out.raw.count() == out.dead_letters.count() == 0


def test_long_strings_decode(spark):
    session.prepare(spark)
    texts = [seen("c1", 0, note="x" * 300_000), seen("c1", 0, note='\\"}' * 100_000)]
    rows = records(spark, [(0, i, 0, t) for i, t in enumerate(texts)])
    assert [r.status for r in decode.decode_camera_records(rows).collect()] == ["ok", "ok"]


def test_rerun_replaces_the_speeds_of_its_dates(spark, scratch_dir):
    schema = "read_id long, speed_mph double, event_time timestamp"
    old = spark.createDataFrame([(1, 50.0, START), (2, 40.0, START), (3, 30.0, START + timedelta(days=1))], schema)
    traffic.store_speeds(spark, old, scratch_dir)
    now = traffic.store_speeds(spark, old.where("read_id = 1").withColumn("speed_mph", F.lit(61.0)), scratch_dir)
    assert sorted((r.read_id, r.speed_mph) for r in now.collect()) == [(1, 61.0), (3, 30.0)]


def test_expired_records_are_not_written(spark, scratch_dir):
    session.prepare(spark)
    rows = records(spark, [(0, day, day * 86400, "x") for day in range(10)])
    kept = retention.retain(spark, rows, scratch_dir)
    assert sorted(r.offset for r in kept.collect()) == list(range(2, 10))
    assert lake.read_existing(spark, scratch_dir, kept.schema).count() == 8


@pytest.mark.parametrize("number", ["1.0", "100.0", "7", "123456789012345678901234567890123456789012345"])
def test_number_keys_keep_their_text(spark, number):
    session.prepare(spark)
    sent = spark.createDataFrame([(1, f'{{"op": "utx", "x": {{"hash": {number}}}}}')], "msg_id long, value string")
    assert transactions.admit(sent).first().key == number


def test_camera_that_stops_has_an_open_gap(spark, scratch_dir):
    rows = [(i, cam, START + timedelta(minutes=i), "AB1", 0.9, START + timedelta(minutes=i))
            for i in range(60) for cam in ("c1", "c2") if cam == "c1" or i < 30]
    spark.createDataFrame(rows, "read_id long, camera_id string, event_time timestamp, plate_text string, "
                                "confidence double, arrival_time timestamp").write.parquet(f"{scratch_dir}/camera_reads.parquet")
    gap, = traffic.camera_read_gaps(spark, scratch_dir).collect()
    assert (gap.camera_id, gap.gap_end, gap.gap_seconds) == ("c2", None, 30 * 60.0)


def test_two_half_day_runs_equal_one(spark, sf_tiny, scratch_dir):
    reads, registry = traffic.inputs(spark, sf_tiny)
    noon = reads.agg(F.percentile_approx(F.unix_micros("arrival_time"), 0.5)).first()[0]
    whole = traffic.run_job(spark, reads, registry, f"{scratch_dir}/whole")
    for part in (reads.where(F.unix_micros("arrival_time") < noon), reads, reads):
        twice = traffic.run_job(spark, part, registry, f"{scratch_dir}/twice")
    for name in ("alerts", "speeds", "counters", "raw", "dead_letters"):
        assert same(spark_rows(getattr(twice, name)), spark_rows(getattr(whole, name).select(*getattr(twice, name).columns))), name
    published = twice.alert_topic.read(spark)
    assert published.count() == published.distinct().count() >= twice.alerts.count()


@pytest.mark.parametrize("query", [
    plate_speeds_stream, landing.lake_compaction, ledger.tx_ancestor_packages, ledger.tx_spendable_coins])
def test_empty_tables_give_no_rows(spark, sf_tiny, scratch_dir, query):
    for name in ("camera_reads", "camera_registry", "tx_fee_messages"):
        pq.write_table(pq.read_table(f"{sf_tiny}/{name}.parquet").slice(0, 0), f"{scratch_dir}/{name}.parquet")
    assert query(spark, scratch_dir).count() == 0
