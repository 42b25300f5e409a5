"""Mine hard negatives: rows of another label that score nearly as high as a row of the anchor's own.

Vectors are scaled to whole numbers and dealt into tiles. Every tile of anchors meets
every tile of candidates, and Strassen's recursion multiplies the two: it splits both
matrices into quarters, padded with zeros where they are odd, and needs seven products
of quarters instead of eight. Whole numbers make its additions exact.

A first pass keeps the best rows of the same label from each pair of tiles and merges
them into an anchor's positives. A second pass keeps, for each positive, the best rows
of other labels that score from ``near`` of its score up to the score itself, and
merges these too. Ties go to the smaller id.

Rows whose id, label or vector is null, or whose vector holds a null or non-finite
component, take no part; nor do vectors so long that products would not fit 64 bits
(a length of 2**27.5 after scaling). Repeated rows count once, and of different rows
with one id the smallest. Vectors of different sizes are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.session import job_dir

ANCHORS, CANDIDATES = 1024, 2048        # rows in a tile
SMALL = 16                              # matrices this narrow are multiplied directly
LONGEST = 2.0 ** 55                     # squared length of a scaled vector
NONE = -2 ** 62                         # below every score


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def usable(vector: Column, scale: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2.0)))
    return F.coalesce(finite & (squares < LONGEST), F.lit(False))


def tiles(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """One row per tile: ``width, tile, tiles, ids, labels, vectors``, ordered by id; ``tiles`` counts those of the width."""
    counts = rows.groupBy("width").agg(F.ceil(F.count("*") / size).cast("int").alias("tiles"))
    dealt = rows.join(counts, "width").withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id").combine_chunks()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        whole = np.floor(flat * scale).astype(np.int32)
        return pa.table({
            "width": key[0:1], "tile": key[1:2], "tiles": table.column("tiles")[:1],
            "ids": pa.array([table.column("vec_id").to_numpy()]), "labels": pa.array([table.column("label").to_numpy()]),
            "vectors": pa.array([whole.tobytes()], pa.binary())})

    return dealt.groupBy("width", "tile").applyInArrow(
        gather, "width int, tile int, tiles int, ids array<long>, labels array<long>, vectors binary")


def met(anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each tile of anchors beside each tile of candidates, every pair under a key of its own."""
    a = anchors.select("width", F.col("tile").alias("asking"), *[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors")],
                       *[c for c in anchors.columns if c == "positives"])
    places = candidates.groupBy("width").agg(F.first("tiles").alias("n"))
    a = a.join(places, "width").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).drop("n")
    places = anchors.groupBy("width").agg(F.first("tiles").alias("n"))
    c = candidates.drop("tiles").join(places, "width").withColumn("asking", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).drop("n")
    return a.join(c, ["width", "asking", "tile"])


def products(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every pair's row, scores, ids and whether labels are equal."""
    for batch in batches:
        for row in range(batch.num_rows):
            pair = batch.slice(row, 1)
            own, ids, own_labels, labels = (pair.column(c).flatten().to_numpy() for c in ("anchor_ids", "ids", "anchor_labels", "labels"))
            a, b = (np.frombuffer(pair.column(c)[0].as_buffer(), dtype=np.int32).astype(np.int64).reshape(len(of), -1)
                    for c, of in (("anchor_vectors", own), ("vectors", ids)))
            yield pair, strassen(a, np.ascontiguousarray(b.T)), own, ids, own_labels[:, None] == labels


def best(found: DataFrame, per: list[str], score: str, of: str, k: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.col(score).desc(), of)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(spark: SparkSession, rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
         near: tuple[int, int] = (80, 100), scale: int = 256, anchors_tile: int = ANCHORS, candidates_tile: int = CANDIDATES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchor`` marks.

    ``rows`` holds ``vec_id, embedding, label``. A negative scores at least ``near[0] / near[1]`` of its positive.
    """
    work = job_dir(spark, "hard_negatives")
    own = F.struct("label", "vector", "asks")
    (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"), scale))
     .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
             F.coalesce(anchor, F.lit(False)).alias("asks"))
     .groupBy("vec_id").agg(F.min(own).alias("own")).select("vec_id", "own.*", F.size("own.vector").alias("width"))
     .write.parquet(f"{work}/rows"))
    usable_rows = spark.read.parquet(f"{work}/rows")
    tiles(usable_rows, candidates_tile, scale).write.parquet(f"{work}/candidates")
    tiles(usable_rows.where("asks"), anchors_tile, scale).write.parquet(f"{work}/anchors")
    candidates, anchors = spark.read.parquet(f"{work}/candidates"), spark.read.parquet(f"{work}/anchors")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, scores, own, ids, same in products(batches):
            scores[~same | (own[:, None] == ids)] = NONE
            k = min(positives, len(ids))
            row, column = np.nonzero((scores >= -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]) & (scores != NONE))
            order = np.lexsort((column, -scores[row, column], row))         # ids ascend by column
            row, column = row[order], column[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[first], column[first]
            yield pa.RecordBatch.from_pydict({
                "width": np.full(len(row), pair.column("width")[0].as_py(), dtype=np.int32),
                "tile": np.full(len(row), pair.column("asking")[0].as_py(), dtype=np.int32),
                "anchor_id": own[row], "positive_id": ids[column], "positive_score": scores[row, column]})

    (best(met(anchors, candidates).mapInArrow(alike, "width int, tile int, anchor_id long, positive_id long, positive_score long"),
          ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").write.parquet(f"{work}/positives"))
    wanted = spark.read.parquet(f"{work}/positives").groupBy("width", "tile").agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives"))
    low, high = near

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, scores, own, ids, same in products(batches):
            anchor_id, positive_id, limit = (c.to_numpy() for c in pair.column("positives").flatten().flatten())
            asked = np.searchsorted(own, anchor_id)
            scores[same] = NONE
            order = np.argsort(-scores, axis=1, kind="stable")
            scores = np.take_along_axis(scores, order, axis=1)
            start = (scores[asked] > limit[:, None]).sum(axis=1)
            place = start[:, None] + np.arange(negatives)
            score = scores[asked[:, None], np.minimum(place, len(ids) - 1)]
            inside = (place < len(ids)) & (score != NONE)
            row, nth = np.nonzero(inside & (np.where(inside, score, 0) * high >= limit[:, None] * low))
            yield pa.RecordBatch.from_pydict({
                "anchor_id": anchor_id[row], "positive_id": positive_id[row], "negative_id": ids[order[asked[row], place[row, nth]]],
                "positive_score": limit[row], "negative_score": score[row, nth]})

    found = met(anchors.join(wanted, ["width", "tile"]), candidates).mapInArrow(
        window, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
