"""Remove long byte strings that already stand earlier in the corpus.

Text is judged as UTF-8 bytes. A byte goes when some ``width``-byte string that
covers it also starts earlier: in a document with a smaller id, or before it in
the same one. Strings are judged on the input, overlaps count, and none crosses
a document's end. A null text counts as empty; texts shorter than ``width`` stay
whole; rows without a doc_id are never compared and keep their text.

Bytes that may repeat are gathered in shards of bounded size. Each shard gets a
suffix array and common-prefix lengths, which put equal strings side by side.
Where a crowded group of strings fills several shards, each is merged into
those before it by binary search.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm import shared_windows as sw
from streamlake.llm.suffix_array import common_prefixes, suffix_array
from streamlake.session import job_dir

SHARD_BYTES = 200_000
GRAM = 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A batch's texts as one array of bytes, and their limits in it."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), bounds


def cut_bytes(text: str | None):
    data = (text or "").encode()
    return lambda start, end: data[start:end]


def first_strings(rows: list[tuple], width: int, seen: list[bytes]) -> list[np.ndarray]:
    """For rows ``(hash, doc_id, start, count, piece)`` in that order, which windows came first.

    ``seen`` holds, sorted, the strings of earlier shards that share the first row's hash.
    """
    text = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
    offset = np.concatenate(([0], np.cumsum([len(r[4]) for r in rows])))
    starts = np.zeros(len(text), dtype=bool)
    for at, r in zip(offset, rows):
        starts[at:at + r[3]] = True
    order = suffix_array(text)
    classes = np.flatnonzero(common_prefixes(text, order) < width)
    earliest = np.minimum.reduceat(np.where(starts[order], order, len(text)), classes)
    first = np.zeros(len(text) + 1, dtype=np.uint8)
    first[earliest] = 1
    if seen:
        data = text.tobytes()
        for at, r in zip(offset, rows):
            if r[0] != rows[0][0]:
                break
            for i in range(at, at + r[3]):
                if first[i]:
                    place = bisect_left(seen, data[i:i + width])
                    if place < len(seen) and seen[place] == data[i:i + width]:
                        first[i] = 0
    return [first[at:at + r[3]] for at, r in zip(offset, rows)]


def shard_decider(width: int, shard_bytes: int):
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple] = []
        size, last, seen = 0, None, []
        distinct: set[bytes] = set()

        def finish(unfinished: int | None) -> pa.RecordBatch:
            nonlocal seen
            firsts = first_strings(shard, width, seen)
            if unfinished is None:
                seen = []
            else:
                new = sorted(r[4][i:i + width] for r, f in zip(shard, firsts) if r[0] == unfinished
                             for i in np.flatnonzero(f))
                seen = list(merge(seen, new)) if shard[0][0] == unfinished else new
            kept = [(r[1], r[2], r[3], f.tobytes()) for r, f in zip(shard, firsts) if f.any()]
            return firsts_batch(kept)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("hash", "doc_id", "start", "count", "piece"))):
                if row[0] != last:
                    distinct = set()
                    if size >= shard_bytes:
                        yield finish(None)
                        shard, size = [], 0
                elif size >= 2 * shard_bytes:
                    yield finish(last)
                    shard, size = [], 0
                last = row[0]
                if row[4] not in distinct:      # a later copy of a whole piece holds no first window
                    distinct.add(row[4])
                    shard.append(row)
                    size += len(row[4])
        if shard:
            yield finish(None)

    return decide


def firsts_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, count, first = zip(*rows) if rows else ([],) * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(first, pa.binary())],
        names=["doc_id", "start", "count", "first"])


def repeated_strings(spark: SparkSession, docs: DataFrame, width: int = 100, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, marks``: what ``shared_windows.covered`` needs to tell a document's repeated bytes."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = job_dir(spark, "suffix_dedup")
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sw.repeated_spans(known, text_bytes, width, GRAM, across=False).write.parquet(f"{work}/spans")
    repeated = spark.read.parquet(f"{work}/spans")
    by_doc = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "start", "count")).alias("spans"))
    pieces = sw.span_texts(docs, by_doc, cut_bytes, width)
    first = sw.first_windows(pieces, shard_decider(width, shard_bytes), partitions)
    return sw.marks(repeated, first)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, width: int = 100,
                          shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: ``doc_id, kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans, kept_sha256``."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in sw.slices(whole)):
            data, bounds = text_bytes(batch.column("text"))
            data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
            gone = sw.covered(bounds, width, batch.column("marks"))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
            n = np.diff(bounds)
            begins = gone & ~np.concatenate(([False], gone[:-1]))
            begins[bounds[:-1][n > 0]] = gone[bounds[:-1][n > 0]]
            runs = np.diff(np.concatenate(([0], np.cumsum(begins)))[bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(n),
                 pa.array(n - np.array([len(k) for k in kept], dtype=np.int64)), pa.array(runs, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = repeated_strings(spark, docs, width, shard_bytes)
    return (docs.select("doc_id", "text").join(found, "doc_id", "left")
            .mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
