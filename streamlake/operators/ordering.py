"""Order-dependent steps that stay parallel when one key holds much of the data.

A plain window over a key sorts all of that key's rows in one task. These
helpers split each key into ordered buckets, work inside the buckets in
parallel, and carry what crosses a bucket edge through a small table of one
row per (key, bucket), whose size is bounded by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "position") -> DataFrame:
    """Number rows within ``keys`` from 1 in ``order`` (unique per key).

    ``bucket`` must be non-decreasing in ``order`` within a key.
    """
    b = df.withColumn("_b", bucket)
    counts = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_b")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    inner = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order))
    return (b.withColumn("_inner", inner).join(before, [*keys, "_b"])
            .withColumn(name, (F.col("_before") + F.col("_inner")).cast("bigint"))
            .drop("_b", "_before", "_inner"))


def previous_row(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                 bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``carry`` columns within ``keys`` in ``order``.

    ``order`` must be unique within a key and ``bucket`` non-decreasing in it.
    Inside a bucket the previous row comes from ``lag``; the first row of a
    bucket takes the last row of the key's nearest earlier non-empty bucket.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    rec = F.struct(*[F.col(c) for c in fields])
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    inside = b.withColumn("_prev", F.lag(rec).over(w))
    last = b.groupBy(*keys, "_b").agg(F.max(rec).alias("_last"))
    edge = (last.withColumn("_edge", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
            .select(*keys, "_b", "_edge"))
    out = (inside.join(edge, [*keys, "_b"], "left")
           .withColumn("_p", F.coalesce("_prev", "_edge")))
    return out.select(*df.columns, *[F.col("_p")[c].alias(prefix + c) for c in carry])


def previous_among(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                   bucket: Column, among: dict[str, Column]) -> DataFrame:
    """``previous_row`` for several overlapping sets of rows at once.

    Each name in ``among`` becomes a struct of the ``carry`` columns of the previous
    row for which its condition holds. All sets share one shuffle of the rows; none
    is needed if they are partitioned by ``keys`` and ``bucket`` already.
    """
    rec = F.struct(*dict.fromkeys([*order, *carry]))
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    inside = b.withColumns({f"_in_{name}": F.last(F.when(held, rec), True).over(w) for name, held in among.items()})
    edge = (b.groupBy(*keys, "_b").agg(*[F.max(F.when(held, rec)).alias(f"_last_{name}") for name, held in among.items()])
            .select(*keys, "_b", *[F.last(f"_last_{name}", True).over(earlier).alias(f"_edge_{name}") for name in among]))
    found = {name: F.coalesce(f"_in_{name}", f"_edge_{name}") for name in among}
    return inside.join(edge, [*keys, "_b"], "left").select(
        *df.columns, *[F.struct(*[p[c].alias(c) for c in carry]).alias(name) for name, p in found.items()])


def running_last(df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column,
                 name: str) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` over the rows of the key up to and
    including this one in ``order``.

    ``value`` should grow with ``order`` (a struct led by the order columns),
    so the greatest is the latest. Inside a bucket a running window gives it;
    earlier buckets contribute through one row per (key, bucket).
    """
    b = df.withColumn("_b", bucket).withColumn("_val", value)
    inside = F.max("_val").over(Window.partitionBy(*keys, "_b").orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = b.groupBy(*keys, "_b").agg(F.max("_val").alias("_bl"))
    carry = per_bucket.select(
        *keys, "_b",
        F.max("_bl").over(Window.partitionBy(*keys).orderBy("_b")
                          .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return (b.withColumn("_inside", inside).join(carry, [*keys, "_b"])
            .withColumn(name, F.coalesce("_inside", "_carry"))
            .drop("_b", "_val", "_inside", "_carry"))
