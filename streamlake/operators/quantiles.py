"""Exact quantiles of positive numbers in groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096               # ranges between a number and its e-fold


def exact_quantiles(rows: DataFrame, group: str, value: str, percents: list[int]) -> DataFrame:
    """``group, percent, quantile``: the smallest value that at least ``percent`` % of the group don't exceed.

    Values are counted in narrow ranges first. Only the range that holds a quantile is
    then read value by value. ``value`` is neither null nor negative.
    """
    span = F.when(F.col(value) > 0, F.floor(F.log(F.col(value)) * RANGES)).otherwise(F.lit(-2 ** 40)).cast("bigint")
    values = rows.groupBy(group, span.alias("_span"), F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    so_far = Window.partitionBy(group).orderBy("_span")
    spans = values.groupBy(group, "_span").agg(F.sum("_n").alias("_n")).select(
        group, "_span", F.sum("_n").over(so_far).alias("_upto"), F.col("_n").alias("_in"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_all"))
    holding = spans.withColumn("percent", F.explode(F.array(*map(F.lit, percents)))).where(
        (F.col("_upto") * 100 >= F.col("percent") * F.col("_all"))
        & ((F.col("_upto") - F.col("_in")) * 100 < F.col("percent") * F.col("_all")))
    within = Window.partitionBy(group, "percent").orderBy("_value")
    reached = values.join(holding, [group, "_span"]).withColumn("_reached", F.col("_upto") - F.col("_in") + F.sum("_n").over(within))
    return (reached.where(F.col("_reached") * 100 >= F.col("percent") * F.col("_all"))
            .groupBy(group, "percent").agg(F.min("_value").alias("quantile")))
