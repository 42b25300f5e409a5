"""Registry changes published to their topic come back as they were."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from frames import diff, same, spark_rows
from streamlake import session
from streamlake.operators import registry as reg
from streamlake.plans import traffic
from streamlake.sources.tables import read_table

AT = datetime(2024, 5, 1, 12, 0, 0, 123456)


def test_values_survive(spark):
    schema = "seq bigint, camera_id string, latitude double, longitude double, road_segment_id string, changed_at timestamp, deleted boolean"
    rows = [(5, "c1", 0.1 + 0.2, -1e-300, ' "Straße"\n\\ ', AT, False), (7, "C1 ", None, None, None, AT, False),
            (9, "c1", 40.0, 1.0, "s", AT, True), (11, "", 5e-324, 179.99999999999997, "", AT, False)]
    got = reg.read_changes(reg.change_records(spark.createDataFrame([*rows, rows[0]], schema)))
    assert sorted(map(tuple, got.collect())) == [rows[0], rows[1], (9, "c1", None, None, None, AT, True), rows[3]]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_topic_gives_the_same_registry_also_when_compacted(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    session.prepare(spark)
    want = spark_rows(traffic.registry_compaction(spark, data_dir))
    records = traffic.registry_topic(spark, data_dir, f"{scratch_dir}/changes").read(spark)
    newest = records.groupBy("key").agg(F.max("offset").alias("offset"))
    for topic in (records, records.join(newest, ["key", "offset"], "left_semi")):
        got = spark_rows(reg.compact(reg.read_changes(topic)).select("camera_id", *reg.LOCATION, "seq", "changed_at"))
        assert same(got, want), diff(got, want)
    assert records.count() == read_table(spark, data_dir, "registry_changes").select("seq").distinct().count()
