"""Transaction tables and what is derived from them, against plain Python over the parsed messages."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from frames import diff, same, rows, spark_rows
from streamlake import session
from streamlake.operators import ledger
from streamlake.operators.components import contracted_components
from streamlake.operators.reach import reach
from streamlake.plans import ledger as plans

START = datetime(2026, 3, 2, 6, 59)
WHOLE = range(-2 ** 63, 2 ** 63)


def whole(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and v in WHOLE else None


def members(v, *names):
    for name in names:
        v = v.get(name) if isinstance(v, dict) else None
    return v


def transactions(messages):
    """First admitted message per hash: ``hash -> (received, msg_id, x)``."""
    first = {}
    for msg_id, received, text in sorted(messages, key=lambda m: (m[1], m[0])):
        try:
            message, _ = json.JSONDecoder().raw_decode((text or "").lstrip(" \t\r\n"))
        except ValueError:
            continue
        x = members(message, "x")
        if members(message, "op") == "utx" and isinstance(members(x, "hash"), str):
            first.setdefault(x["hash"], (received, msg_id, x))
    return first


def coin_rows(first):
    out = []
    for tx, (received, _, x) in first.items():
        for side, name, inside in (("input", "inputs", ["prev_out"]), ("output", "out", [])):
            for i, e in enumerate(x.get(name) if isinstance(x.get(name), list) else []):
                address = members(e, *inside, "addr")
                spent = [whole(members(e, *inside, n)) if inside else None for n in ("tx_index", "n")]
                out.append((tx, side, i, address if isinstance(address, str) else None, whole(members(e, *inside, "value")), *spent, received.date()))
    return out


def owners(coins):
    """Smallest linked address per funding address, by merging sets."""
    groups, together = {}, defaultdict(set)
    for tx, side, _, address, *_ in coins:
        if side == "input" and address:
            together[tx].add(address)
    for addresses in together.values():
        merged = set(addresses).union(*[groups[a] for a in addresses if a in groups])
        groups.update((a, merged) for a in merged)
    return {a: min(g, key=lambda s: s.encode()) for a, g in groups.items()}, groups


@pytest.fixture(scope="module")
def made_up_messages():
    """Messages made up for the test: a busy address in a tenth of them, odd members and repeats."""
    out = []
    for i in range(300):
        own = [f"a{i % 37}", f"a{i * 7 % 41}"] if i % 3 else [f"b{i}"]
        if i % 10 == 0:
            own.append("busy")
        x = {"hash": f"h{i % 290}", "tx_index": i, "fee": (i % 50) * 10, "size": 100 + i % 3, "time": 1,
             "inputs": [{"prev_out": {"addr": a, "value": i, "tx_index": i % 120, "n": j}} for j, a in enumerate(own)],
             "out": [{"addr": f"a{i % 5}", "value": 2 ** 62, "n": 0}, {"addr": own[0], "value": 5}, {"addr": f"new{i % 4}", "value": None}, 7, None]}
        out.append((i, START + timedelta(seconds=i), json.dumps({"op": "utx", "x": x})))
    odd = ['{"op":"utx","x":{"hash":"o1","inputs":[{"prev_out":{"addr":5,"value":12.0,"tx_index":"3","n":1e0}},{}],"out":{}, "fee":"5","size":9}}',
           '{"op":"utx","x":{"hash":"o2","inputs":null,"out":[{"addr":"","value":99999999999999999999}],"fee":2.5,"size":2}} rest',
           '{"op":"utx","x":{"hash":17}}', '{"op":"utx","x":{}}', '{"op":"block"}', "{", None, " "]
    return out + [(1000 + i, START + timedelta(hours=2, seconds=i), t) for i, t in enumerate(odd)]


@pytest.fixture(scope="module", params=["made up", "sf0.01", "odd"])
def feed(request, spark, made_up_messages):
    """Messages, the landed folder or rows as a loader, and the loaded tables."""
    session.prepare(spark)
    schema = "msg_id bigint, received_at timestamp, value string"
    if request.param == "made up":
        messages = made_up_messages
    else:
        folder = request.getfixturevalue("sf_small" if request.param == "sf0.01" else "odd_dir")
        table = pq.read_table(f"{folder}/tx_fee_messages.parquet", columns=["msg_id", "received_at", "value"]).to_pylist()
        messages = [(r["msg_id"], r["received_at"].replace(tzinfo=None), r["value"]) for r in table]
    frame = spark.createDataFrame(messages, schema).repartition(4)
    work = session.job_dir(spark, "test")
    tables = plans.load(spark, frame, f"{work}/lake", f"{work}/1")
    count = {name: tables.read(name).count() for name in plans.TABLES}
    again = plans.load(spark, frame, f"{work}/lake", f"{work}/2")
    assert count == {name: again.read(name).count() for name in plans.TABLES}       # loading twice changes nothing
    return transactions(messages), again, work


def test_tables(spark, feed):
    first, tables, _ = feed
    got = [tuple(r) for side in ("inputs", "outputs") for r in tables.read(side).selectExpr(
        "tx_hash", f"'{side[:-1]}'", "position", "address", "value", "spent_tx_index", "spent_n", "CAST(received_at AS DATE)").collect()]
    assert same(rows(got), rows(coin_rows(first))), diff(rows(got), rows(coin_rows(first)))
    assert tables.read("transactions").count() == len(first)


def test_wallets_and_flows(spark, feed):
    first, tables, work = feed
    coins = coin_rows(first)
    owner, _ = owners(coins)
    found = plans.wallets(spark, tables, f"{work}/wallets")
    assert {r.address: r.wallet for r in found.collect()} == owner
    payer = {tx: owner[a] for tx, side, _, a, *_ in coins if side == "input" and a}
    paid = defaultdict(lambda: [set(), 0])
    for tx, side, _, address, value, *_ in coins:
        if side == "output" and address and tx in payer and owner.get(address, address) != payer[tx]:
            entry = paid[payer[tx], owner.get(address, address)]
            entry[0].add(tx)
            entry[1] += value or 0
    got = ledger.flows(tables.read("inputs"), tables.read("outputs"), found).collect()
    assert {(r.from_wallet, r.to_wallet): (r.transactions, int(r.amount)) for r in got} == {k: (len(t), v) for k, (t, v) in paid.items()}


def test_double_spends(feed):
    first, tables, _ = feed
    spenders = defaultdict(set)
    for tx, side, _, _, _, index, n, _ in coin_rows(first):
        if side == "input" and index is not None and n is not None:
            spenders[index, n].add((*first[tx][:2], tx))
    want = [(*coin, len(by), min(by)[2], max(by)[2], min(by)[0], max(by)[0]) for coin, by in spenders.items() if len(by) > 1]
    got = spark_rows(ledger.double_spends(tables.read("inputs")))
    assert same(got, rows(want)), diff(got, rows(want))


def test_fee_rates(feed):
    first, tables, _ = feed
    hours = defaultdict(list)
    for received, _, x in first.values():
        fee, size = (v if isinstance(v, (int, float)) and not isinstance(v, bool) else None for v in (x.get("fee"), x.get("size")))
        hours[received.replace(minute=0, second=0, microsecond=0)].append(
            fee / size if fee is not None and size is not None and fee >= 0 and size > 0 else None)
    want = []
    for hour, rates in hours.items():
        r = sorted(v for v in rates if v is not None)
        quantile = [r[-(-p * len(r) // 100) - 1] if r else None for p in (10, 50, 90)]
        want.append((hour, len(rates), len(r), r[0] if r else None, *quantile, r[-1] if r else None, sum(r) / len(r) if r else None))
    got = spark_rows(plans.fee_rates(tables.read("transactions")))
    assert same(got, rows(want)), diff(got, rows(want))


def test_components_of_paths_stars_and_nothing(spark, scratch_dir):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(100, 200)] + [(7000, 7000)]
    found = contracted_components(spark, spark.createDataFrame(edges, "src int, dst int"), f"{scratch_dir}/some")
    assert {r.vertex: r.component for r in found.collect()} == {**{i: 0 for i in range(61)}, **{i: 100 for i in (*range(100, 200), 1000)}}
    assert contracted_components(spark, spark.createDataFrame([], "src int, dst int"), f"{scratch_dir}/none").count() == 0


def ancestry(first):
    """Parents and all ancestors per transaction, by walking the links one by one."""
    made = defaultdict(set)
    for tx, (_, _, x) in first.items():
        if whole(x.get("tx_index")) is not None:
            made[x["tx_index"]].add(tx)
    parents = {tx: set() for tx in first}
    for tx, side, _, _, _, index, _, _ in coin_rows(first):
        if side == "input" and index is not None:
            parents[tx] |= made[index] - {tx}
    ancestors = {}
    for tx in first:
        seen, left = {tx}, [tx]
        while left:
            new = parents[left.pop()] - seen
            seen |= new
            left += new
        ancestors[tx] = seen - {tx}
    return parents, ancestors


def test_ancestor_packages(spark, feed):
    first, tables, work = feed
    parents, ancestors = ancestry(first)
    want = []
    for tx in first:
        xs = [first[t][2] for t in {tx} | ancestors[tx]]
        priced = [(x["fee"], x["size"]) for x in xs if all(type(x.get(n)) in (int, float) for n in ("fee", "size")) and x["fee"] >= 0 and x["size"] > 0]
        fee, size = (float(sum(p[i] for p in priced)) for i in (0, 1))
        want.append((tx, len(parents[tx]), len(ancestors[tx]), len(xs) - len(priced), fee, size, fee / size if size else None))
    got = spark_rows(plans.ancestor_packages(spark, tables, f"{work}/packages"))
    assert same(got, rows(want)), diff(got, rows(want))


def test_spendable_coins(spark, feed):
    first, tables, work = feed
    _, ancestors = ancestry(first)
    coins, spenders = coin_rows(first), defaultdict(set)
    for tx, side, _, _, _, index, n, _ in coins:
        if side == "input" and index is not None and n is not None:
            spenders[index, n].add(tx)
    competing = set().union(*(by for by in spenders.values() if len(by) > 1))
    want = [(tx, position, address, value, not competing.isdisjoint({tx} | ancestors[tx])) for tx, side, position, address, value, *_ in coins
            if side == "output" and (whole(first[tx][2].get("tx_index")), position) not in spenders]
    got = spark_rows(plans.spendable_coins(spark, tables, f"{work}/coins"))
    assert same(got, rows(want)), diff(got, rows(want))


def test_reach_over_long_chains_and_cycles(spark, scratch_dir):
    links = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 202), (202, 200), (202, 203), (300, 300)]
    start = [(i, i) for i in (0, 90, 100, 200, 300)]
    found = reach(spark.createDataFrame(start, "root int, node int"), spark.createDataFrame(links, "node int, next int"), f"{scratch_dir}/some").collect()
    want = {(r, n) for r in (0, 90, 100) for n in range(r, 101)} | {(200, n) for n in range(200, 204)} | {(300, 300)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    none = spark.createDataFrame([], "root int, node int")
    assert reach(none, spark.createDataFrame(links, "node int, next int"), f"{scratch_dir}/none").count() == 0
