"""Laws the operators promise, checked on the landed tables and on hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from streamlake import session
from streamlake.operators import registry as reg
from streamlake.operators import routing
from streamlake.plans import traffic
from streamlake.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_again_changes_nothing(spark, sf_small):
    once = traffic.tumbling_dedup(spark, sf_small)
    assert rows(routing.tumbling_dedup(once)) == rows(once)


def test_merging_the_changes_again_changes_nothing(spark, odd_dir):
    session.prepare(spark)
    registry = read_table(spark, odd_dir, "camera_registry")
    changes = read_table(spark, odd_dir, "registry_changes")
    merged = reg.merge_snapshot(registry, changes)
    again = reg.merge_snapshot(merged.drop("source"), changes)
    assert rows(again.drop("source")) == rows(merged.drop("source"))


def test_pair_distance_is_symmetric_and_zero_only_at_one_place(spark):
    # Made-up cameras for the test: two share a position, one is on another segment.
    cams = spark.createDataFrame([
        ("c1", 40.71, -74.01, "s1"), ("c2", 40.73, -74.02, "s1"), ("c3", 40.71, -74.01, "s1"),
        ("c4", 40.75, -74.00, "s2"), ("c5", None, -74.00, "s1"),
    ], "camera_id string, latitude double, longitude double, road_segment_id string")
    out = {(r.camera_a, r.camera_b): r.miles for r in reg.segment_pairs(cams).collect()}
    assert set(out) == {("c1", "c2"), ("c1", "c3"), ("c2", "c3")}
    assert out[("c1", "c3")] == 0.0 and out[("c1", "c2")] > 0
    assert abs(out[("c1", "c2")] - out[("c2", "c3")]) < 1e-12
    flipped = cams.select("camera_id", F.col("latitude"), F.col("longitude"), "road_segment_id")
    assert {k: round(v, 12) for k, v in out.items()} == \
        {(r.camera_a, r.camera_b): round(r.miles, 12) for r in reg.segment_pairs(flipped).collect()}


def test_history_intervals_never_overlap(spark, sf_small):
    hist = traffic.registry_history(spark, sf_small).collect()
    by_cam = {}
    for h in hist:
        by_cam.setdefault(h.camera_id, []).append(h)
    far = datetime(9999, 1, 1)
    near = datetime(1, 1, 2)
    for states in by_cam.values():
        spans = sorted(((s.valid_from or near), (s.valid_to or far)) for s in states)
        for (a0, a1), (b0, b1) in zip(spans, spans[1:]):
            assert a1 <= b0
        assert all(a0 < a1 for a0, a1 in spans)


def test_watermark_is_one_running_maximum(spark):
    # Made-up reads: arrival order differs from event order, and one read is far late.
    t0 = datetime(2026, 3, 1, 8, 0)
    session.prepare(spark)
    data = [(1, t0, t0 + timedelta(seconds=1)), (2, t0 + timedelta(minutes=5), t0 + timedelta(seconds=2)),
            (3, t0 + timedelta(seconds=10), t0 + timedelta(minutes=3)), (4, t0, t0 + timedelta(minutes=3))]
    reads = spark.createDataFrame([(i, "cam", e, "P", 0.9, a) for i, e, a in data],
                                  "read_id bigint, camera_id string, event_time timestamp, plate_text string, "
                                  "confidence double, arrival_time timestamp")
    from streamlake.operators.lateness import with_watermark
    got = {r.read_id: r.watermark for r in with_watermark(reads).collect()}
    assert got[1] is None
    assert got[2] == t0 - timedelta(seconds=30)
    assert got[3] == t0 + timedelta(minutes=5) - timedelta(seconds=30)
    assert got[4] == got[3]
