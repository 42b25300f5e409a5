"""Speeds meet their windows in joins whose memory doesn't grow with the table."""

from datetime import datetime, timedelta

from streamlake.operators import windows
from streamlake.streaming.alerts import ALERTS, update_alerts


def test_windows_unfold_after_the_join_and_are_never_broadcast(spark):
    start = datetime(2024, 5, 1, 12)
    made_up = [("s", "P", 10.0, start), ("s", "Q", 100.0, start + timedelta(minutes=59)), ("s", "R", 50.0, start + timedelta(minutes=60)),
               ("t", "P", 70.0, start + timedelta(hours=30))]
    speeds = spark.createDataFrame(made_up, "road_segment_id string, plate_text string, speed_mph double, event_time timestamp")
    compared = windows.speed_vs_window(speeds)
    found = {(r.plate_text, r.event_time, r.window_start): (r.window_avg, r.is_slow) for r in compared.collect()}
    want = {}
    for segment, plate, mph, at in made_up:
        for i in range(60):
            begin = at - timedelta(minutes=i)
            inside = [m for s, _, m, t in made_up if s == segment and begin <= t < begin + timedelta(hours=1)]
            want[plate, at, begin] = sum(inside) / len(inside), mph < 0.8 * sum(inside) / len(inside)
    assert found == want and len({slow for _, slow in want.values()}) == 2
    assert "Broadcast" not in compared._jdf.queryExecution().executedPlan().toString()


def test_neighbouring_steps_are_summed_together_before_windows_are_shuffled(spark):
    speeds = spark.range(300).selectExpr("'s' AS road_segment_id", "double(id) AS speed_mph", "timestamp_seconds(id * 60) AS event_time")
    stats = windows.window_stats(speeds)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan.split("Generate explode")[1]
    found = {r.window_start.timestamp() // 60: (r.speeds, r.speed_sum) for r in stats.collect()}
    assert found == {w: (len(held), sum(held)) for w in range(-59, 300) if (held := range(max(w, 0), min(w + 60, 300)))}


def generated_rows(plan) -> int:
    """How many rows the explode steps of an executed plan made."""
    inner = [getattr(plan, of)() for name, of in (("AdaptiveSparkPlan", "executedPlan"), ("QueryStage", "plan")) if name in plan.nodeName()]
    children = plan.children()
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == "Generate" else 0
    return own + sum(map(generated_rows, inner + [children.apply(i) for i in range(children.size())]))


def test_touched_steps_are_not_spread_over_their_windows(spark):
    minute, steps = 28_000_000, 2000
    made_up = [("s", mph, minute) for mph in [10.0] * 10 + [100.0] * 3]
    speeds = spark.createDataFrame(made_up, "road_segment_id string, speed_mph double, m long").selectExpr(
        "road_segment_id", "speed_mph", "timestamp_seconds(m * 60) AS event_time")
    touched = spark.range(minute - 29 - steps, minute - 29).selectExpr("'s' AS road_segment_id", "id AS _step")

    class Tables:
        tables = {}

        def current(self, name, lo):
            return spark.createDataFrame([], ALERTS.schema)

        def add(self, name, rows):
            self.found, self.rows = rows.collect(), rows
            return rows

    tables = Tables()
    update_alerts(tables, touched, lambda lo: speeds, None)
    # only windows that hold a touched step are updated
    assert sorted(r.window_start.timestamp() // 60 for r in tables.found) == list(range(minute - 59, minute - 29))
    assert generated_rows(tables.rows._jdf.queryExecution().executedPlan()) < 10 * steps
