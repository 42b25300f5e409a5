"""Plate reports against plain Python over the located reads."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from frames import diff, rows, same, spark_rows
from streamlake.operators import lateness, registry as reg, routing, sightings, windows
from streamlake.operators.ordering import previous_among
from streamlake.plans import plates, traffic


@pytest.fixture(scope="module", params=["sf_tiny", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def located(spark, folder):
    return [r.asDict() for r in traffic.registry_lookup(spark, folder).collect()]


def test_misread_plates(spark, folder):
    reads = located(spark, folder)
    seen = Counter(r["plate_text"] for r in reads)
    nearest = {}
    for one in (r for r in reads if seen[r["plate_text"]] == 1):
        for other in reads:
            a, b = one["plate_text"], other["plate_text"]
            gap = abs((one["event_time"] - other["event_time"]).total_seconds())
            if (seen[b] > 1 and len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 and gap <= 600
                    and one["road_segment_id"] == other["road_segment_id"]):
                nearest[one["read_id"], a, b] = min(gap, nearest.get((one["read_id"], a, b), gap))
    got, want = spark_rows(plates.plate_misread_candidates(spark, folder)), rows([(*k, v) for k, v in nearest.items()])
    assert same(got, want), diff(got, want)


def test_misread_plates_by_hand(spark):
    at = "timestamp'2024-05-01 12:00:00'"
    table = spark.sql(f"""SELECT * FROM VALUES (1, 'AB1', {at}, 's'), (2, 'AB8', {at} + INTERVAL 600 SECONDS, 's'), (3, 'AB8', {at} - INTERVAL 601 SECONDS, 's'),
        (4, 'Ä', {at}, 's'), (5, 'é', {at}, 's'), (6, 'é', {at} + INTERVAL 1 SECONDS, 't'), (7, '', {at}, 's'), (8, 'XB1', {at}, 't'), (9, 'XB1', {at}, 't')
        AS reads(read_id, plate_text, event_time, road_segment_id)""")
    assert spark_rows(plates.misread_candidates(table)) == [(1, "AB1", "AB8", 600.0), (4, "Ä", "é", 0.0)]


def test_routes(spark, folder):
    speeds = {r.read_id: r.speed_mph for r in traffic.speed_outlier_filter(spark, folder).collect()}
    want = []
    reads = sorted(located(spark, folder), key=lambda r: (r["plate_text"], r["event_time"], r["read_id"]))
    for plate, own in groupby(reads, key=lambda r: r["plate_text"]):
        trips = []
        for r in own:
            if not trips or (r["event_time"] - trips[-1][-1]["event_time"]).total_seconds() >= 7200:
                trips.append([])
            trips[-1].append(r)
        for trip in trips:
            for i, (segment, leg) in enumerate(groupby(trip, key=lambda r: r["road_segment_id"]), 1):
                leg = list(leg)
                found = [speeds[r["read_id"]] for r in leg if r["read_id"] in speeds]
                want.append((plate, trip[0]["event_time"], i, segment, leg[0]["event_time"], leg[-1]["event_time"], len(found),
                             sum(found) / len(found) if found else None))
    got = spark_rows(plates.plate_route_speeds(spark, folder))
    assert same(got, rows(want)), diff(got, rows(want))


def test_restated_alerts_equal_two_separate_runs(spark, sf_small):
    reads, registry = traffic.inputs(spark, sf_small)
    first = traffic.stages(reads, registry).speeds
    admitted = routing.confident(lateness.with_watermark(reads.distinct())).where("plate_text IS NOT NULL")
    restated = sightings.plausible(sightings.speeds(sightings.previous_sighting(reg.lookup(routing.tumbling_dedup(admitted), registry))))
    found = defaultdict(lambda: [None, 0, None, 0])
    for i, speeds in enumerate((first, restated)):
        for r in windows.slow_counts(speeds).collect():
            found[r.road_segment_id, r.window_start][2 * i:2 * i + 2] = r.avg_speed, r.slow_cars
    change = {(True, True): "kept", (False, True): "added", (True, False): "withdrawn"}
    want = rows([(*k, change[v[1] >= 10, v[3] >= 10], *v) for k, v in found.items() if max(v[1], v[3]) >= 10])
    got = spark_rows(plates.late_read_restatement(spark, sf_small))
    assert same(got, want), diff(got, want)
    assert len({r[2] for r in want}) > 1


def test_both_runs_share_one_shuffle_of_the_reads_by_plate(spark, sf_tiny):
    plan = plates.late_read_restatement(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    by_plate = [line for line in plan.splitlines() if "Exchange hashpartitioning(plate_text" in line]
    assert by_plate and not any("camera_id" in line for line in by_plate)


def test_previous_rows_among_overlapping_sets(spark):
    made_up = [("P", at, at % 3 != 0, at % 4 != 1) for at in (0, 1, 2, 3, 5, 8, 9, 21, 22, 40, 41, 65)]
    df = spark.createDataFrame(made_up, "plate string, at int, a boolean, b boolean")
    got = previous_among(df, ["plate"], ["at"], ["at"], F.floor(F.col("at") / 10), {"before_a": F.col("a"), "before_b": F.col("b")})
    for r in got.collect():
        for held, name in ((2, "before_a"), (3, "before_b")):
            assert r[name]["at"] == max((m[1] for m in made_up if m[1] < r["at"] and m[held]), default=None)
