"""The transaction feed plans agree row by row with a plain-Python statement of the rules."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

import txoracle as O
from streamlake import session
from streamlake.operators import transactions
from streamlake.plans import transactions as T
from streamlake.sources import logs


def table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ingest_keeps_admitted_text_under_its_hash(spark, data_dir):
    want = {}
    for m in table(data_dir, "tx_messages"):
        outcome, key = O.admission(m["value"])
        if outcome == "admitted":
            want[m["msg_id"]] = (key, m["value"])
    got = {r.msg_id: (r.key, r.value) for r in T.tx_ingest(spark, data_dir).collect()}
    assert got == want


def test_admission_outcomes_sum_to_the_feed(spark, data_dir):
    msgs = table(data_dir, "tx_messages")
    want = Counter(O.admission(m["value"])[0] for m in msgs)
    got = {r.outcome: r.messages for r in T.tx_admission_drops(spark, data_dir).collect()}
    assert got == dict(want)
    assert sum(got.values()) == len(msgs)


def test_enrich_one_row_per_record(spark, data_dir):
    recs = table(data_dir, "mempool_log")
    got = T.tx_enrich(spark, data_dir).collect()
    assert len(got) == len(recs)
    want = Counter()
    for r in recs:
        e = O.enrichment(r["value"])
        out = json.dumps(O.plain(e[5]), sort_keys=True, default=str) if e[0] else r["value"]
        want[(r["partition"], r["offset"], e[0], e[1], e[2], e[3], e[4], out)] += 1
    seen = Counter()
    for g in got:
        out = g.value_out
        if g.enriched:
            out = json.dumps(O.plain(O.parse(g.value_out)[1]), sort_keys=True, default=str)
        seen[(g.partition, g.offset, g.enriched, g.tx_hash, g.tx_time, g.total_inputs, g.total_outputs, out)] += 1
    assert seen == want


def test_passthrough_reasons(spark, data_dir):
    recs = table(data_dir, "mempool_log")
    want = Counter()
    for r in recs:
        text = r["value"]
        if O.blank(text):
            want["blank"] += 1
            continue
        ok, v = O.parse(text)
        if not ok:
            want["unparsable"] += 1
        elif not isinstance(v, dict):
            want["not_object"] += 1
        elif not isinstance(v.get("x"), dict):
            want["no_x"] += 1
        else:
            want["enriched"] += 1
    got = {r.reason: r.records for r in T.tx_passthrough_reasons(spark, data_dir).collect()}
    assert got == dict(want)


def test_ingest_enrich_fields(spark, data_dir):
    want = {}
    for m in table(data_dir, "tx_messages"):
        outcome, key = O.admission(m["value"])
        if outcome == "admitted":
            e = O.enrichment(m["value"])
            want[m["msg_id"]] = (key, *e[1:5])
    got = {r.msg_id: (r.key, r.tx_hash, r.tx_time, r.total_inputs, r.total_outputs)
           for r in T.tx_ingest_enrich(spark, data_dir).collect()}
    assert got == want


def test_rebroadcast_counts(spark, data_dir):
    groups: dict[str, list] = {}
    for m in table(data_dir, "tx_messages"):
        outcome, key = O.admission(m["value"])
        if outcome == "admitted":
            groups.setdefault(key, []).append(m)
    want = {k: (len(v), len({m["value"] for m in v}), min(m["received_at"] for m in v),
                max(m["received_at"] for m in v)) for k, v in groups.items()}
    got = {r.key: (r.messages, r.distinct_values, r.first_received, r.last_received)
           for r in T.tx_rebroadcast_counts(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, (n, d, lo, hi) in want.items():
        g = got[k]
        assert (g[0], g[1]) == (n, d)
        assert g[2].timestamp() == lo.timestamp() and g[3].timestamp() == hi.timestamp()


def test_log_key_audit(spark, data_dir):
    want = {}
    for r in table(data_dir, "mempool_log"):
        outcome, key = O.admission(r["value"])
        if outcome != "admitted":
            want[(r["partition"], r["offset"])] = (r["key"], None, "not_admissible")
        elif r["key"] != key:
            want[(r["partition"], r["offset"])] = (r["key"], key, "key_mismatch")
    got = {(r.partition, r.offset): (r.key, r.expected_key, r.problem)
           for r in T.tx_log_key_audit(spark, data_dir).collect()}
    assert got == want


# Made-up feed messages for the test, one per parsing rule.
EDGE_MESSAGES = [
    (1, '{"op":"utx","x":{"hash":"ab12"}}', "admitted", "ab12"),
    (2, '  \n{"op":"utx","x":{"hash":"cd34"}} trailing words', "admitted", "cd34"),
    (3, '{"op":"utx","x":{"hash":12.50}}', "admitted", "12.5"),
    (21, '{"op":"utx","x":{"hash":-42}}', "admitted", "-42"),
    (4, '{"op":"utx","x":{"hash":null}}', "admitted", "null"),
    (5, '{"op":"utx","x":{"hash":true}}', "admitted", "true"),
    (6, '{"op":"utx","x":{"hash":[1,2]}}', "admitted", ""),
    (7, '{"op":"utx","x":{"hash":"a"},"x":{"hash":"b"}}', "admitted", "b"),
    (8, '{"op":"utx","x":{"h\\u0061sh":"esc"}}', "admitted", "esc"),
    (9, "{'op':'utx','x':{'hash':'q'}}", "unparsable", None),
    (10, '{"op":"utx","x":{"hash":"t"', "unparsable", None),
    (11, "utx", "unparsable", None),
    (12, "", "unparsable", None),
    (13, None, "unparsable", None),
    (14, '["op","utx"]', "not_object", None),
    (15, '{"op":" utx","x":{"hash":"s"}}', "wrong_op", None),
    (16, '{"op":"UTX","x":{"hash":"u"}}', "wrong_op", None),
    (17, '{"x":{"hash":"m"}}', "wrong_op", None),
    (18, '{"op":"utx","x":"hash"}', "no_hash", None),
    (19, '{"op":"utx","x":{"time":1}}', "no_hash", None),
    (20, '{"op":"utx"}', "no_hash", None),
]


def test_admission_edge_rows(spark):
    from datetime import datetime, timezone
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(i, t, v) for i, v, _, _ in EDGE_MESSAGES]
    df = spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, value string")
    from streamlake.operators.transactions import with_admission
    got = {r.msg_id: (r.outcome, r.key) for r in with_admission(df).collect()}
    assert got == {i: (o, k) for i, _, o, k in EDGE_MESSAGES}
    assert got == {i: O.admission(v) for i, v, _, _ in EDGE_MESSAGES}


def test_numbers_beyond_usual_ranges(spark):
    session.prepare(spark)
    long = "12345678901234567890123456789012345678901"
    texts = [f'{{"op":"utx","n":{long},"s":"{long}","q\\"":null,"tx_hash":1,"x":{{"hash":"h","v":[{long}],"time":9.223372036854775808e18}}}}',
             '{"op":"utx","x":{"hash":1e400,"time":-9.223372036854775808e18}}', '{"op":"utx","x":{"hash":"\\"Infinity\\"","time":-1e30}}']
    records = spark.createDataFrame(list(enumerate(texts)), "msg_id bigint, value string")
    assert [r.key for r in transactions.admit(records).orderBy("msg_id").collect()] == ["h", "Infinity", '"Infinity"']
    first, second, third = transactions.enrich(records).orderBy("msg_id").collect()
    assert json.loads(first.value_out) == {**json.loads(texts[0]), "tx_hash": "h", "tx_time": None, "total_inputs": 0, "total_outputs": 0}
    assert (first.tx_time, second.tx_time, third.tx_time) == (None, -2 ** 63, None)


def test_archive_files_hold_at_most_a_hundred_records_and_reruns_add_none(spark, scratch_dir):
    rows = spark.range(1050).selectExpr("CAST(id % 3 AS INT) AS partition", "id AS offset", "timestamp'2024-05-01' AS timestamp",
                                        "'k' AS key", "IF(id % 7 = 0, NULL, concat('line\n', id)) AS value")
    for _ in range(2):
        stored = logs.archive(spark, rows.unionByName(rows.limit(9)), scratch_dir + "/raw")
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.select("partition", "offset", "value").collect()))
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 100 and sum(sizes) == 1050
