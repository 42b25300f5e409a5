"""Compaction keeps every row, whether it finishes or is stopped, and settles at once."""

from datetime import datetime, timedelta

import pytest

from streamlake.plans import landing
from streamlake.plans.traffic import camera_reads, lake_camera_events
from streamlake.sources.snapshots import Snapshots, Table


def test_hourly_reads_are_merged_into_one_file_a_date(spark, odd_dir):
    found = {r.event_date: r for r in landing.lake_compaction(spark, odd_dir).collect()}
    want = {r.event_date: r["count"] for r in lake_camera_events(spark, odd_dir).groupBy("event_date").count().collect()}
    assert {date: r.reads for date, r in found.items()} == want
    assert all(r.files_after == 1 <= r.files_before for r in found.values()) and any(r.files_before > 2 for r in found.values())


def test_stopped_repeated_and_later_compaction(spark, scratch_dir, monkeypatch):
    columns = {"events": Table("id bigint, at timestamp", time="at", part_hours=24)}

    def opened():
        return Snapshots(spark, scratch_dir, columns, merge_at=1000)

    def add(lo, hi):
        table, start = opened(), datetime(2024, 5, 1)
        table.begin_next()
        table.add("events", spark.createDataFrame([(i, start + timedelta(hours=i % 40)) for i in range(lo, hi)], "id bigint, at timestamp"))
        table.commit()

    def ids():
        return sorted(r.id for r in opened().read("events").collect())

    for i in range(5):
        add(i * 1000, i * 1000 + 1000)
    reader = opened().read("events")
    files = opened().files("events")
    with monkeypatch.context() as stop:
        stop.setattr(Snapshots, "commit", lambda self: 1 / 0)         # stopped just before it counts
        with pytest.raises(ZeroDivisionError):
            opened().compact("events")
    assert opened().files("events") == files and ids() == list(range(5000))
    opened().compact("events", file_bytes=20_000)
    merged = opened().files("events")
    assert all(1 <= merged[part] < n for part, n in files.items() if n > 1) and ids() == list(range(5000))
    assert reader.count() == 5000           # a reader that began before goes on
    opened().compact("events", file_bytes=20_000)
    assert opened().files("events") == merged
    add(5000, 5010)
    opened().compact("events")
    assert set(opened().files("events").values()) == {1} and ids() == list(range(5010))


def test_hourly_writes_go_on_from_the_list_they_wrote(spark, scratch_dir, odd_dir, monkeypatch):
    opened, newest = [], Snapshots.open_newest
    monkeypatch.setattr(Snapshots, "open_newest", lambda self: opened.append(self) or newest(self))
    reads = camera_reads(spark, odd_dir)
    landing.land_hourly(spark, reads, f"{scratch_dir}/reads", scratch_dir)
    hours = reads.selectExpr("date_trunc('hour', arrival_time)").distinct().count()
    assert len(opened) <= 2 < hours
    stored = landing.raw_reads(spark, f"{scratch_dir}/reads").read("reads")
    assert stored.select("batch_id").distinct().count() == hours and stored.count() == reads.count()
    order = stored.groupBy("batch_id").agg({"arrival_time": "min"}).orderBy("batch_id").collect()
    assert [r[1] for r in order] == sorted(r[1] for r in order)
