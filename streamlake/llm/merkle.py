"""Prove that documents belong to a dataset, by Merkle trees that meet in a butterfly exchange.

Every document is a leaf: the digest of its columns. The leaves of each group, such
as a source, form a tree of their own, and the groups' roots form the dataset's tree.
On every level, up to ``fanout`` consecutive nodes are hashed into one.

A tree's leaves are cut into aligned blocks, and each block hashes its own subtree.
Then blocks meet in groups of ``fanout``, one from each of the neighbouring subtrees,
swap their subtree roots and all hash the parent. After each such round a block knows
the next level of its ancestors and their siblings, so the last round leaves every
block with its whole proof and nothing has to be passed down again. The blocks of an
unfinished last subtree also stand in for those it lacks.

Nulls differ from empty values in a digest, and rows without a group form a group.
Every row is a leaf, repeated ones too; ties in the order column are broken by digest.
An empty table has no leaves and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.session import job_dir

FANOUT = 16
BLOCK_LEVELS = 2        # levels that a block hashes by itself, so it holds 256 leaves
NO_STEPS = "array<struct<before: string, after: string>>"


def written(value: Column | str) -> Column:
    """A value as text that tells where it ends, and null from every value."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column | str) -> Column:
    return F.sha2(F.concat(*map(written, columns)), 256)


def together(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def parents(nodes: str, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
    return F.transform(runs, lambda r: together(F.slice(nodes, r * fanout + 1, fanout)))


def step(nodes: Column, at: Column, fanout: int) -> Column:
    """What stands before and after node ``at`` (from 0) in its run of ``nodes``."""
    nth = at % fanout
    return F.struct(F.array_join(F.slice(nodes, at - nth + 1, nth), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, F.lit(fanout - 1) - nth), "").alias("after"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    return together(F.transform(proof, lambda s: F.concat(s["before"], s["after"])))


def numbered(spark: SparkSession, rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Rows with their ``place`` (from 0) in ``order`` within their ``tree``, and the tree's ``total``.

    Ranges of rows are sorted in parallel; only each range's count per tree is added up.
    """
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumns({"part": F.spark_partition_id(), "nth": F.monotonically_increasing_id()}).write.parquet(path))
    placed = spark.read.parquet(path)
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "part").agg(F.min("nth").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("total"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(runs, ["tree", "part"]).withColumn("place", F.col("nth") + F.col("shift")).drop("part", "nth", "shift")


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree, place, root, proof`` for each of the nodes ``tree, place, total, node`` of whole trees."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    nodes = nodes.select("tree", "place", "total", "node", F.array().cast(NO_STEPS).alias("proof"))
    size = 1                                            # nodes below each subtree root that is swapped
    while size < most:
        going = F.col("total") > size
        last = F.col("total") - 1 - (F.col("total") - 1) % size
        seats = F.when(going & (F.col("place") >= last), F.sequence("place", last + size - 1, F.col("total") - last))
        seated = nodes.withColumn("seat", F.explode(F.coalesce(seats, F.array("place"))))
        meeting = Window.partitionBy("tree", F.floor(F.col("seat") / (size * fanout)), F.col("seat") % size)
        met = seated.withColumn("met", F.sort_array(F.collect_list(F.struct("seat", "node")).over(meeting))["node"])
        own = F.floor(F.col("seat") / size) % fanout
        nodes = met.where("seat = place").select(
            "tree", "place", "total", F.when(going, together(F.col("met"))).otherwise(F.col("node")).alias("node"),
            F.when(going, F.concat("proof", F.array(step(F.col("met"), own.cast("int"), fanout))))
            .otherwise(F.col("proof")).alias("proof"))
        size *= fanout
    return nodes.select("tree", "place", F.col("node").alias("root"), "proof")


def build(spark: SparkSession, rows: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id",
          keep: list[str] | None = None, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each row's ``leaf``, ``proof``, its group's ``subroot`` and the dataset's ``root``, beside the columns ``keep``.

    ``columns`` are digested in the given order. ``fold(leaf, proof)`` gives the root.
    """
    work = job_dir(spark, "merkle")
    keep = [order] if keep is None else keep
    leaves = rows.select(written(group).alias("tree"), F.col(group).alias("group"), F.col(order).alias("order"),
                         row_digest(*columns).alias("leaf"), F.struct(*keep).alias("kept"))
    leaves.write.parquet(f"{work}/leaves")
    placed = numbered(spark, spark.read.parquet(f"{work}/leaves"), ["order", "leaf"], f"{work}/placed")

    block = placed.groupBy("tree", F.floor(F.col("place") / fanout ** block_levels).alias("block")).agg(
        F.first("total").alias("total"), F.first("group").alias("group"),
        F.sort_array(F.collect_list(F.struct("place", "leaf", "kept"))).alias("leaves"))
    block = block.withColumn("level0", F.col("leaves.leaf"))
    node = F.col("level0")[0]
    for i in range(block_levels):
        block = block.withColumn(f"level{i + 1}", parents(f"level{i}", fanout))
        node = F.when(F.col("total") > fanout ** i, F.col(f"level{i + 1}")[0]).otherwise(node)
    block.withColumn("node", node).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")

    in_tree = exchange(blocks.select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("total") / fanout ** block_levels).alias("total"), "node"), fanout)
    in_tree.write.parquet(f"{work}/subroots")
    in_tree = spark.read.parquet(f"{work}/subroots")
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), "group", F.col("tree").alias("of")).join(
        in_tree.where("place = 0").select(F.col("tree").alias("of"), F.col("root").alias("node")), "of")
    groups = numbered(spark, groups, ["group"], f"{work}/groups")
    top = groups.join(exchange(groups, fanout).withColumnRenamed("proof", "top"), ["tree", "place"]).select(
        F.col("of").alias("tree"), F.col("node").alias("subroot"), "root", "top")

    # a block's proof goes to its runs of leaves first, then to their leaves
    nth = F.col("run")
    inside = [F.when(F.col("total") > fanout ** i, step(F.col(f"level{i}"), F.floor(nth / fanout ** (i - 1)).cast("int"), fanout))
              for i in range(1, block_levels)]
    runs = (blocks.join(in_tree.select("tree", F.col("place").alias("block"), F.col("proof").alias("upper")), ["tree", "block"])
            .join(top, "tree")
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.size("level1") - 1)))
            .select("total", "subroot", "root", F.slice("leaves", nth * fanout + 1, fanout).alias("leaves"),
                    F.concat(F.array_compact(F.array(*inside)) if inside else F.array().cast(NO_STEPS), "upper", "top").alias("above")))
    found = runs.select("total", "subroot", "root", "above", F.col("leaves.leaf").alias("near"), F.posexplode("leaves").alias("at", "of"))
    beside = F.when(F.col("total") > 1, F.array(step(F.col("near"), F.col("at"), fanout))).otherwise(F.array().cast(NO_STEPS))
    return found.select(*[F.col("of.kept")[c].alias(c) for c in keep], F.col("of.leaf").alias("leaf"),
                        F.concat(beside, "above").alias("proof"), "subroot", "root")
