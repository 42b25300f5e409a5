"""Decoding the raw camera topic, its key audit, and the backfill from it."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pandas as pd
import pyarrow.parquet as pq
import pytest

from frames import diff
from streamlake.plans import traffic

ISO_INSTANT = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)")


def decode_value(text):
    """(camera_id, event_time, plate_text, confidence) of a well-formed value, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    cam, ts, plate, conf = (v.get(k) for k in ("camera_id", "event_time", "plate_text", "confidence"))
    if not (isinstance(cam, str) and isinstance(plate, str) and isinstance(ts, str)):
        return None
    if isinstance(conf, bool) or not isinstance(conf, (int, float)):
        return None
    if not ISO_INSTANT.fullmatch(ts):
        return None
    text_ts = ts.replace("Z", "+00:00")
    head, _, tail = text_ts.partition(".")
    if tail:
        frac = re.match(r"\d+", tail).group(0)
        text_ts = f"{head}.{(frac + '000000')[:6]}{tail[len(frac):]}"
    try:
        instant = datetime.fromisoformat(text_ts)
    except ValueError:
        return None
    return cam, instant.astimezone(timezone.utc), plate, float(conf)


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def feed_records(data_dir):
    rows = pq.read_table(f"{data_dir}/camera_feed.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if (r["partition"], r["offset"]) not in seen:
            seen.add((r["partition"], r["offset"]))
            out.append(r)
    return out


def test_decode_matches_plain_json_rules(spark, data_dir):
    got = {(r.partition, r.offset): r for r in traffic.camera_event_decode(spark, data_dir).collect()}
    records = feed_records(data_dir)
    assert len(got) == len(records)
    for r in records:
        g = got[(r["partition"], r["offset"])]
        want = decode_value(r["value"])
        assert g.raw_value == r["value"]
        if want is None:
            assert g.status == "malformed" and g.camera_id is None and g.event_time is None
        else:
            assert g.status == "ok", r["value"]
            assert (g.camera_id, g.plate_text, g.confidence) == (want[0], want[2], want[3])
            assert g.event_time.timestamp() == want[1].timestamp()
            assert g.arrival_time.timestamp() == r["timestamp"].timestamp()


def test_key_audit(spark, data_dir):
    want = set()
    for r in feed_records(data_dir):
        d = decode_value(r["value"])
        if d is not None and r["key"] != d[2]:
            want.add((r["partition"], r["offset"], r["key"], d[2]))
    got = {tuple(r) for r in traffic.camera_feed_key_audit(spark, data_dir).collect()}
    assert got == want


def test_decode_judges_any_nesting_depth_and_trailing_text(spark):
    from streamlake.operators.decode import decode_camera_records
    # Made-up camera records: deep nesting, braces inside strings, and text after the object.
    base = '"camera_id":"C1","event_time":"2024-01-01T00:00:00Z","plate_text":"P1","confidence":0.9'
    deep = "{" + base + ',"x":' + '{"a":' * 7 + "1" + "}" * 7 + "}"
    values = {
        0: "{" + base + "}",
        1: deep,
        2: " \n" + deep + " \t",
        3: "{" + base + ',"note":"}{ not a brace"}',
        4: "{" + base + '} {"b":2}',
        5: "{" + base + "} x",
        6: "{" + base + "}]",
        7: deep + "}",
        8: "[{" + base + "}]",
    }
    rows = [(0, k, "P1", v, datetime(2024, 1, 1, tzinfo=timezone.utc)) for k, v in values.items()]
    records = spark.createDataFrame(
        rows, "partition int, offset long, key string, value string, timestamp timestamp")
    got = {r.offset: r.status for r in decode_camera_records(records).collect()}
    want = {k: ("ok" if decode_value(v) is not None else "malformed") for k, v in values.items()}
    assert got == want
    assert [k for k, s in sorted(got.items()) if s == "ok"] == [0, 1, 2, 3]
