"""Connected components of an undirected graph held as an edge DataFrame.

Each vertex starts labelled with itself. A round takes, for every vertex,
the smallest label among itself and its neighbours, then jumps each label to
its own label (label of the label), which halves path lengths; rounds repeat
until no label changes. Labels only ever decrease and stay inside the
vertex's component, so the fixed point labels every vertex with the smallest
vertex id of its component. Every round is a pair of joins and a grouping;
its labels are written to the working folder so lineage stays one round deep
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between distinct vertices, each once."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def components(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """``vertex, component`` for every vertex in an edge; component is the smallest vertex id."""
    e = undirected(edges)
    e.write.parquet(f"{work_dir}/edges")
    e = spark.read.parquet(f"{work_dir}/edges")
    labels = e.groupBy(F.col("src").alias("vertex")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label"))
    for i in count():
        spread = (e.join(labels.withColumnRenamed("vertex", "dst").withColumnRenamed("label", "nl"), "dst")
                  .groupBy(F.col("src").alias("vertex")).agg(F.min("nl").alias("nl")))
        step = labels.join(spread, "vertex", "left").select(
            "vertex", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jump = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.vertex"), "left")
                .select(F.col("a.vertex").alias("vertex"),
                        F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        path = f"{work_dir}/labels-{i}"
        jump.write.parquet(path)
        nxt = spark.read.parquet(path)
        changed = (nxt.join(labels.withColumnRenamed("label", "old"), "vertex")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = nxt
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("component"))


def contracted_components(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """``vertex, component`` as above, for large graphs and hubs with very many neighbours.

    Every round merges each vertex into the one of its neighbourhood that comes first in
    an order drawn anew for the round, so the graph shrinks by a steady share whatever its
    shape, and only what is left of it is read again. Then the merges are followed back.
    """
    def draw(vertex: str, turn: int):
        return F.struct(F.xxhash64(vertex, F.lit(turn)).alias("order"), F.col(vertex).alias("vertex"))

    merges = []
    left = undirected(edges)
    for turn in count():
        left.write.parquet(f"{work_dir}/edges-{turn}")
        left = spark.read.parquet(f"{work_dir}/edges-{turn}")
        if left.limit(1).count() == 0:
            break
        into = left.groupBy("src").agg(F.min(draw("dst", turn)).alias("first")).select(
            F.col("src").alias("vertex"), F.least("first", draw("src", turn))["vertex"].alias("into"))
        into.write.parquet(f"{work_dir}/merges-{turn}")
        into = spark.read.parquet(f"{work_dir}/merges-{turn}")
        merges.append(into)
        src, dst = (into.select(F.col("vertex").alias(end), F.col("into").alias(f"new_{end}")) for end in ("src", "dst"))
        left = undirected(left.where("src < dst").join(src, "src").join(dst, "dst"), "new_src", "new_dst")
    if not merges:
        return left.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    group = merges.pop().select("vertex", F.col("into").alias("last"))
    for turn, into in reversed(list(enumerate(merges))):
        later = group.withColumnRenamed("vertex", "into")
        into.join(later, "into", "left").select("vertex", F.coalesce("last", "into").alias("last")).write.parquet(f"{work_dir}/groups-{turn}")
        group = spark.read.parquet(f"{work_dir}/groups-{turn}")
    smallest = group.groupBy("last").agg(F.min("vertex").alias("component"))
    return group.join(smallest, "last").select("vertex", "component")
