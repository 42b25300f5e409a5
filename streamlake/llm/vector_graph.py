"""Nearest neighbours by beam search over robustly pruned graphs.

Distinct vectors are dealt at random into shards of a bounded size, and each
shard gets a directed graph. A vector joins the graph by a greedy search for
itself: of the vectors met on the way, the nearest is kept as a neighbour and
drops all others that are ``REACH`` times closer to it than to the new vector,
then the next nearest, and so on. Such edges point in different directions, so
few hops lead anywhere. Vectors join in batches that double in size, and each
batch searches the graph built so far.

A query runs a beam search in every shard of its vector length, and the shards'
nearest are merged. Equal vectors are one vertex with their smallest ids, as no
more than the wanted number can be among the nearest. Rows whose vector is null,
zero or holds a null or non-finite component take no part. Repeated rows count
once, and a query skips all rows with its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.session import job_dir

SHARD = 10_000          # vectors whose graph one task builds
QUERIES = 100_000       # queries that one task answers in a shard
DEGREE, WIDTH, REACH = 32, 64, 1.2
SEARCH_WIDTH = 128
TOGETHER = 512          # searches that advance in step


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and squared distances of the nearest points met, nearest first; -1 and infinity fill up."""
    rows = np.arange(len(queries))
    place = np.full((len(queries), width), -1, dtype=np.int64)
    far = np.full(place.shape, np.inf, dtype=np.float32)
    done = np.ones(place.shape, dtype=bool)
    place[:, 0], done[:, 0] = start, False
    far[:, 0] = ((queries - points[start]) ** 2).sum(axis=1)
    seen = np.zeros((len(queries), len(points)), dtype=bool)
    seen[:, start] = True
    active = rows
    while len(active):
        nearest = done[active].argmin(axis=1)           # beams are sorted, so the first not yet followed
        done[active, nearest] = True
        near = graph[place[active, nearest]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        row, column = np.nonzero(fresh)
        to = near[row, column]
        seen[active[row], to] = True
        apart = points[to] - queries[active[row]]
        new = np.full(near.shape, np.inf, dtype=np.float32)
        new[row, column] = np.einsum("ij,ij->i", apart, apart)
        all_far = np.concatenate((far[active], new), axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        far[active] = np.take_along_axis(all_far, order, axis=1)
        place[active] = np.take_along_axis(np.concatenate((place[active], near), axis=1), order, axis=1)
        done[active] = np.take_along_axis(np.concatenate((done[active], ~fresh), axis=1), order, axis=1)
        active = active[~done[active].all(axis=1)]
    place[np.isinf(far)] = -1
    return place, far


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours for each of ``own`` among its candidates ``near`` (-1: none)."""
    near = np.where(near == own[:, None], -1, near)
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    apart = ((points[near] - points[own][:, None]) ** 2).sum(axis=2)
    apart[near < 0] = np.inf
    between = np.einsum("bik,bjk->bij", points[near], points[near], optimize=True)
    norms = np.einsum("bii->bi", between)
    between = norms[:, :, None] + norms[:, None, :] - 2 * between
    kept = np.full((len(own), DEGREE), -1, dtype=np.int64)
    rows = np.arange(len(own))
    for i in range(DEGREE):
        best = apart.argmin(axis=1)
        left = np.isfinite(apart[rows, best])
        if not left.any():
            break
        kept[left, i] = near[rows, best][left]
        apart[REACH ** 2 * between[rows, best] <= apart] = np.inf
        apart[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Each point's neighbours (-1 fills up), and where searches start."""
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((len(points), DEGREE), -1, dtype=np.int64)
    order = np.random.default_rng(0).permutation(len(points))
    order = order[order != start]
    at = 0
    while at < len(order):
        batch = order[at:at + min(max(at, 1), TOGETHER)]
        at += len(batch)
        graph[batch] = prune(points, batch, beam_search(points, graph, start, points[batch], WIDTH)[0])
        source, target = np.repeat(batch, DEGREE), graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        for turn in range(0, int(count.max(initial=0)), DEGREE):     # links back, as many at once as fit
            some = count > turn
            nth = first[some, None] + turn + np.arange(DEGREE)
            back = np.where(nth < (first + count)[some, None], source[np.minimum(nth, len(source) - 1)], -1)
            both = np.concatenate((graph[ends[some]], back), axis=1)
            room = (both >= 0).sum(axis=1) <= DEGREE
            graph[ends[some][room]] = -np.sort(-both[room], axis=1)[:, :DEGREE]
            for part in np.array_split(np.flatnonzero(~room), max(1, int((~room).sum()) // TOGETHER)):
                graph[ends[some][part]] = prune(points, ends[some][part], both[part])
    return graph, start


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def whole_groups(rows: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[bool, pa.Table]]:
    """Sorted rows as one table per key, but rows with a ``query_id`` in pieces after the others."""
    held, key = [], None
    for batch in rows:
        table = pa.Table.from_batches([batch])
        marks = np.stack([table.column(k).to_numpy() for k in keys] + [table.column("query_id").is_valid().to_numpy()])
        edges = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            if hi == lo:
                continue
            this, query = tuple(marks[:-1, lo]), bool(marks[-1, lo])
            if held and (query or this != key):
                yield False, pa.concat_tables(held)
                held = []
            key = this
            if query:
                yield True, table.slice(lo, hi - lo)
            else:
                held.append(table.slice(lo, hi - lo))
    if held:
        yield False, pa.concat_tables(held)


def build(spark: SparkSession, rows: DataFrame, k: int, shard: int = SHARD) -> DataFrame:
    """Index ``vec_id, embedding`` for searches of up to ``k`` neighbours.

    One row per distinct vector: ``length, shard, place, ids, embedding, near, start``.
    """
    work = job_dir(spark, "vector_graph")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    (rows.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
     .withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= k + 1)
     .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
     .withColumn("length", F.size("embedding")).write.parquet(f"{work}/distinct"))
    distinct = spark.read.parquet(f"{work}/distinct")
    shards = distinct.groupBy("length").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    dealt = distinct.join(shards, "length").withColumn("shard", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in whole_groups(batches, ["length", "shard"]):
            graph, start = build_graph(matrix(table.column("embedding").combine_chunks()).astype(np.float32))
            n = table.num_rows
            near = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * DEGREE), pa.array(graph.astype(np.int32).ravel()))
            linked = table.drop_columns(["query_id"]).append_column("place", pa.array(np.arange(n, dtype=np.int32)))
            yield from linked.append_column("near", near).append_column(
                "start", pa.array(np.full(n, start, dtype=np.int32))).to_batches(max_chunksize=10_000)

    (dealt.select("length", "shard", "ids", "embedding", F.lit(None).cast("long").alias("query_id"))
     .repartition("length", "shard").sortWithinPartitions("length", "shard")
     .mapInArrow(link, "length int, shard int, ids array<long>, embedding array<double>, place int, near array<int>, start int")
     .write.parquet(f"{work}/index"))
    return spark.read.parquet(f"{work}/index")


def search(index: DataFrame, queries: DataFrame, k: int, width: int = SEARCH_WIDTH, block: int = QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest rows by Euclidean distance, ties to the smaller id.

    ``queries`` holds ``vec_id, embedding``. Shards with crowds of queries are
    searched by several tasks, each with its own copy of the graph.
    """
    asked = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")).distinct().withColumn(
        "length", F.size("embedding"))
    blocks = asked.groupBy("length").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    empty = {"ids": "array<long>", "place": "int", "near": "array<int>", "start": "int"}
    columns = ["length", "shard", "block", "query_id", "embedding", *empty]
    graphs = index.join(blocks, "length").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "query_id", F.lit(None).cast("long")).select(columns)
    sent = (asked.join(blocks, "length").join(index.select("length", "shard").distinct(), "length")
            .withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int"))
            .withColumns({c: F.lit(None).cast(t) for c, t in empty.items()}).select(columns))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query, table in whole_groups(batches, ["length", "shard", "block"]):
            if not query:
                points = matrix(table.column("embedding").combine_chunks())
                rough, graph = points.astype(np.float32), matrix(table.column("near").combine_chunks())
                ids, start = table.column("ids").combine_chunks(), table.column("start")[0].as_py()
                continue
            for at in range(0, table.num_rows, TOGETHER):
                part = table.slice(at, TOGETHER)
                mine = matrix(part.column("embedding").combine_chunks())
                near = beam_search(rough, graph, start, mine.astype(np.float32), width)[0][:, :k + 1]
                row, column = np.nonzero(near >= 0)
                found = near[row, column]
                score = np.sqrt(((points[found] - mine[row]) ** 2).sum(axis=1))
                own = ids.take(pa.array(found))
                copies = np.repeat(np.arange(len(found)), np.diff(own.offsets.to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("query_id").combine_chunks().take(pa.array(row[copies])), own.flatten(), pa.array(score[copies])],
                    names=["query_id", "vec_id", "score"])

    found = (graphs.unionByName(sent).repartition("length", "shard", "block")
             .sortWithinPartitions("length", "shard", "block", F.col("query_id").isNotNull(), "place")
             .mapInArrow(answer, "query_id long, vec_id long, score double").where("vec_id != query_id"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
