"""Delivering alert records to an HTTP endpoint with retries, then dead-lettering.

Each task posts the alerts of its own partition, ``SENDERS`` at a time, so a slow
or silent service holds up few of them, and no alert passes through the driver. A record is tried
once and then up to ``retries`` more times, waiting ``base_delay * 2**i``
seconds before retry ``i``; a record still failing after that is marked for
the dead-letter output with its last error.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

RETRIES = 3
SENDERS = 16
BASE_DELAY_SECONDS = 0.5
TIMEOUT_SECONDS = 5.0

DELIVERY_SCHEMA = "alert_id string, key string, value string, attempts int, status string, error string"


def http_post(endpoint: str, timeout: float = TIMEOUT_SECONDS) -> Callable[[str, str], None]:
    """A sender posting one JSON value; raises on a non-2xx answer or a transport error."""
    def send(key: str, value: str) -> None:
        req = urllib.request.Request(endpoint, data=value.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json", "X-Record-Key": key or ""})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            if not 200 <= resp.status < 300:
                raise OSError(f"HTTP {resp.status}")
    return send


def deliver_one(send: Callable[[str, str], None], key: str, value: str, retries: int,
                base_delay: float, sleep: Callable[[float], None]) -> tuple[int, str, str | None]:
    """Try one record; returns (attempts, status, last error)."""
    error = None
    for attempt in range(retries + 1):
        if attempt:
            sleep(base_delay * 2 ** (attempt - 1))
        try:
            send(key, value)
            return attempt + 1, "delivered", None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
    return retries + 1, "dead_letter", error


def deliver(records: DataFrame, send: Callable[[str, str], None], retries: int = RETRIES,
            base_delay: float = BASE_DELAY_SECONDS, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Post every ``alert_id, key, value`` record; one outcome row per record."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(SENDERS) as senders:
            for b in batches:
                outcomes = list(senders.map(
                    lambda k, v: deliver_one(send, k, v, retries, base_delay, sleep), b["key"], b["value"]))
                yield pd.DataFrame({
                    "alert_id": b["alert_id"], "key": b["key"], "value": b["value"],
                    "attempts": pd.Series([o[0] for o in outcomes], dtype="int32"),
                    "status": [o[1] for o in outcomes], "error": [o[2] for o in outcomes],
                })
    return records.select("alert_id", "key", "value").mapInPandas(run, DELIVERY_SCHEMA)


def undeliverable(records: DataFrame, reason: str) -> DataFrame:
    """Every record marked for the dead-letter output without an attempt, e.g. with no endpoint set."""
    from pyspark.sql import functions as F
    return records.select("alert_id", "key", "value", F.lit(0).alias("attempts"),
                          F.lit("dead_letter").alias("status"), F.lit(reason).alias("error"))
