"""Approximate reports within their stated accuracy, published records, and lake reruns."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from streamlake import session
from streamlake.plans import speeds, traffic, transactions
from streamlake.sources import lake

import txoracle as O
import pyarrow.parquet as pq


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def within_rank(values: list[float], got: float, q: float) -> bool:
    """``got`` is one of ``values`` at a rank within 1% of n of ceil(q * n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    return any(abs(v - got) <= 1e-9 * max(1.0, abs(v)) and abs((i + 1) - target) <= 0.01 * n
               for i, v in enumerate(vals))


def check_distinct(exact: dict, approx: dict) -> None:
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact if exact[k]]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_arrival_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    seen = set()
    for r in pq.read_table(f"{data_dir}/camera_reads.parquet").to_pylist():
        if r["read_id"] in seen:
            continue
        seen.add(r["read_id"])
        lags[r["camera_id"]].append((r["arrival_time"] - r["event_time"]).total_seconds())
    rows = traffic.arrival_lag_quantiles(spark, data_dir).collect()
    assert {r.camera_id for r in rows} == set(lags)
    for r in rows:
        vals = lags[r.camera_id]
        assert r.reads == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within_rank(vals, got, q), (r.camera_id, q, got)


def test_segment_speed_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for r in pq.read_table(f"{data_dir}/speed_log.parquet").to_pylist():
        if r["road_segment_id"] is None or r["speed_mph"] is None or r["speed_mph"] > 200:
            continue
        if isinstance(r["speed_mph"], float) and math.isnan(r["speed_mph"]):
            continue
        hour = r["event_time"].astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        groups[(r["road_segment_id"], hour)].append(r["speed_mph"])
    rows = speeds.segment_speed_quantiles(spark, data_dir).collect()
    assert {(r.road_segment_id, r.hour_start) for r in rows} == set(groups)
    for r in rows:
        vals = groups[(r.road_segment_id, r.hour_start)]
        assert r.speeds == len(vals)
        assert within_rank(vals, r.p50, 0.5) and within_rank(vals, r.p85, 0.85)


def admitted_by_hour(data_dir):
    hours = defaultdict(list)
    for m in pq.read_table(f"{data_dir}/tx_messages.parquet").to_pylist():
        outcome, key = O.admission(m["value"])
        if outcome == "admitted":
            hour = m["received_at"].astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            hours[hour].append((key, O.enrichment(m["value"])))
    return hours


def test_tx_hourly_volume(spark, data_dir):
    want = {h: (len(v), len({k for k, _ in v}), sum(e[3] for _, e in v), sum(e[4] for _, e in v),
                sum(e[2] is None for _, e in v)) for h, v in admitted_by_hour(data_dir).items()}
    got = {r.hour_start: (r.messages, r.distinct_keys, r.inputs, r.outputs, r.null_time)
           for r in transactions.tx_hourly_volume(spark, data_dir).collect()}
    assert got == want


def test_tx_distinct_keys_approx(spark, data_dir):
    exact = {h: len({k for k, _ in v}) for h, v in admitted_by_hour(data_dir).items()}
    got = {r.hour_start: r.approx_keys for r in transactions.tx_distinct_keys_approx(spark, data_dir).collect()}
    check_distinct(exact, got)


def instant(text: str) -> float:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp()


def test_late_event_publish(spark, data_dir):
    late = {r.read_id: r for r in traffic.late_event_split(spark, data_dir).collect()}
    records = traffic.late_event_publish(spark, data_dir).collect()
    assert len(records) == len(late)
    for rec in records:
        v = json.loads(rec.value)
        r = late[v["read_id"]]
        assert rec.key == r.plate_text
        assert (v["camera_id"], v["plate_text"], v["confidence"]) == (r.camera_id, r.plate_text, r.confidence)
        assert instant(v["event_time"]) == r.event_time.timestamp()
        assert instant(v["arrival_time"]) == r.arrival_time.timestamp()


def test_lake_append_is_idempotent(spark, scratch_dir):
    session.prepare(spark)
    t = datetime(2026, 3, 1, 23, 59, 59, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(1, "a", t), (1, "a", t), (2, "b", t)], "read_id bigint, v string, ts timestamp") \
        .selectExpr("*", "to_date(ts) AS event_date")
    path = f"{scratch_dir}/table"
    lake.append_new(spark, rows, path, ["read_id"], "event_date")
    again = lake.append_new(spark, rows, path, ["read_id"], "event_date")
    assert sorted(r.read_id for r in again.collect()) == [1, 2]


def test_lake_upsert_keeps_one_row_per_key(spark, scratch_dir):
    session.prepare(spark)
    path = f"{scratch_dir}/alerts"
    first = spark.createDataFrame([("x", 1, "2026-03-01")], "alert_id string, slow_cars int, alert_date string")
    second = spark.createDataFrame([("x", 5, "2026-03-01"), ("y", 2, "2026-03-02")],
                                   "alert_id string, slow_cars int, alert_date string")
    lake.upsert(spark, first, path, "alert_id", "alert_date")
    out = lake.upsert(spark, second, path, "alert_id", "alert_date")
    assert sorted((r.alert_id, r.slow_cars) for r in out.collect()) == [("x", 5), ("y", 2)]
