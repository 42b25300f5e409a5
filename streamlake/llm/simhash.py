"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of a text's shingle hashes
(XXH64 of the words joined by spaces, seed 42, repeats counted) have it set. A
text with fewer words than a shingle hashes its whole word sequence; one with
none, or null, has fingerprint zero, linked like any other.

Distinct fingerprints are compared exactly, tile against tile. A tile holds the
fingerprints whose equal parts have the same population counts. Two
fingerprints within the radius differ by no more than the radius in the sum of
those counts' differences, so all other tile pairs are skipped. More ``parts``
make smaller tiles with more neighbours: 4 suits up to a few hundred million
documents, 8 more than that. A crowded tile is split into blocks, and the
neighbours stream past each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators.components import components
from streamlake.session import job_dir

BLOCK = 50_000          # a tile's fingerprints that one task holds at once


def fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()       # bytes: only A-Z are lowered
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:].tolist())] or [digest(joined, 42)]
    octets = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(octets), 100_000):
        counts += np.unpackbits(octets[at:at + 100_000], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, bits``: the fingerprint as a signed 64-bit number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, bits long")


def steps_within(parts: int, radius: int) -> list[int]:
    """Tile code differences to compare: one of each opposite pair, and none."""
    found = [()]
    for _ in range(parts):
        found = [s + (d,) for s in found for d in range(-radius, radius + 1) if sum(map(abs, s)) + abs(d) <= radius]
    base = 2 * (64 // parts + radius + 1)
    codes = [sum(d * base ** i for i, d in enumerate(s)) for s in found]
    return sorted(c for c in codes if c >= 0)


def tile_code(parts: int, radius: int):
    """A number that holds the population count of each part of ``bits``."""
    width, base = 64 // parts, 2 * (64 // parts + radius + 1)
    mask = (1 << width) - 1 if parts > 1 else -1
    code = F.lit(0).cast("long")
    for i in range(parts):
        code += F.bit_count(F.shiftrightunsigned("bits", i * width).bitwiseAND(F.lit(mask))) * F.lit(base ** i)
    return code


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``a``-``b`` join, at most one for each end."""
    ends, index = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = index[:len(a)], index[len(a):]
    label = np.arange(len(ends))
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            break
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    linked = label != np.arange(len(ends))
    return ends[linked], ends[label[linked]]


def close_links(rows: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare each block's own fingerprints (``own``, which come first) with those that stream past it."""
    key, held_bits, held_docs = None, [], []
    for batch in rows:
        tile, block, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "block", "other"))
        bits = batch.column("bits").to_numpy().view(np.uint64)
        docs = batch.column("vertex").to_numpy()
        edge = np.flatnonzero(np.concatenate(
            ([True], (tile[1:] != tile[:-1]) | (block[1:] != block[:-1]) | (own[1:] != own[:-1]))))
        links = []
        for lo, hi in zip(edge, [*edge[1:], len(tile)]):
            if (tile[lo], block[lo]) != key:
                key, held_bits, held_docs = (tile[lo], block[lo]), [], []
            if own[lo] == 0:
                held_bits.append(bits[lo:hi])
                held_docs.append(docs[lo:hi])
                continue
            if not held_bits:
                continue
            mine, mine_docs = np.concatenate(held_bits), np.concatenate(held_docs)
            held_bits, held_docs = [mine], [mine_docs]
            rows_at_once = max(1, 4_000_000 // len(mine))
            for at in range(lo, hi, rows_at_once):
                theirs = bits[at:min(hi, at + rows_at_once)]
                i, j = np.nonzero(np.bitwise_count(theirs[:, None] ^ mine[None, :]) <= radius)
                a, b = docs[at:hi][i], mine_docs[j]
                if (a != b).any():
                    links.append(forest(a[a != b], b[a != b]))
        if links:
            a, b = forest(*(np.concatenate(x) for x in zip(*links)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["src", "dst"])


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, radius: int = 2, parts: int = 4,
                    block: int = BLOCK) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest doc_id that links within ``radius`` bits reach.

    Documents with equal fingerprints count as one while comparing. Rows without
    a doc_id get their fingerprint's group, null if no other row has it.
    """
    work = job_dir(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{work}/bits")
    prints = spark.read.parquet(f"{work}/bits")
    prints.groupBy("bits").agg(F.min("doc_id").alias("vertex")).where("vertex IS NOT NULL").withColumn(
        "tile", tile_code(parts, radius)).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")

    blocks = distinct.groupBy("tile").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = distinct.join(blocks, "tile").select(
        "tile", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int").alias("block"), F.lit(0).alias("other"), "bits", "vertex")
    passing = (distinct.select(F.explode(F.array(*[F.col("tile") + s for s in steps_within(parts, radius)])).alias("tile"),
                               "bits", "vertex")
               .join(blocks, "tile")
               .select("tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("other"),
                       "bits", "vertex"))
    links = (own.unionByName(passing).repartition("tile", "block").sortWithinPartitions("tile", "block", "other")
             .mapInArrow(lambda rows: close_links(rows, radius), "src long, dst long"))
    groups = components(spark, links, f"{work}/groups")
    named = distinct.join(groups, "vertex", "left").select("bits", F.coalesce("component", "vertex").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
