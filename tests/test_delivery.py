"""Alert delivery: retries with exponential backoff, then the dead-letter output."""

from __future__ import annotations

from streamlake.operators import delivery


class FlakySender:
    """Fails each key's first ``failures[key]`` sends; made up for the test, no network."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        self.calls: dict[str, int] = {}

    def __call__(self, key: str, value: str) -> None:
        n = self.calls.get(key, 0)
        self.calls[key] = n + 1
        if n < self.failures.get(key, 0):
            raise ConnectionError(f"refused {key}")


def test_deliver_one_backs_off_exponentially():
    waits = []
    send = FlakySender({"seg": 2})
    assert delivery.deliver_one(send, "seg", "{}", 3, 0.5, waits.append) == (3, "delivered", None)
    assert waits == [0.5, 1.0]


def test_deliver_one_dead_letters_after_three_retries():
    waits = []
    attempts, status, error = delivery.deliver_one(FlakySender({"seg": 99}), "seg", "{}", 3, 0.5, waits.append)
    assert (attempts, status) == (4, "dead_letter") and "refused" in error
    assert waits == [0.5, 1.0, 2.0]


def test_deliver_runs_in_tasks(spark):
    rows = [("a1", "seg_1", "{}"), ("a2", "seg_2", "{}"), ("a3", "seg_3", "{}")]
    records = spark.createDataFrame(rows, "alert_id string, key string, value string").repartition(3)
    failures = {"seg_2": 1, "seg_3": 10}
    calls: dict[str, int] = {}

    def send(key: str, value: str) -> None:
        # A made-up flaky service, counted inside the task that delivers the record.
        n = calls.get(key, 0)
        calls[key] = n + 1
        if n < failures.get(key, 0):
            raise ConnectionError(f"refused {key}")
    out = {r.alert_id: (r.attempts, r.status) for r in
           delivery.deliver(records, send, base_delay=0.0, sleep=lambda s: None).collect()}
    assert out == {"a1": (1, "delivered"), "a2": (2, "delivered"), "a3": (4, "dead_letter")}


def test_without_endpoint_every_alert_is_dead_lettered(spark, sf_tiny):
    from streamlake.plans import speeds
    spark.conf.unset(speeds.ALERT_ENDPOINT_CONF)
    out = speeds.alert_http_delivery(spark, sf_tiny).collect()
    assert {r.status for r in out} <= {"dead_letter"}
    assert len(out) == speeds.congestion_alerts(spark, sf_tiny).count()
