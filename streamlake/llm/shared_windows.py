"""Find the fixed-width windows that texts share, without shuffling every window.

A text is a sequence of units (bytes, or words). Every window of ``width``
units picks the least hash among the ``gram``-unit grams inside it, so equal
windows always pick the same hash, wherever they stand. Consecutive windows
with the same pick form one *span*, one row instead of dozens. Spans whose hash
occurs once hold no shared window and go no further. The text of the others is
routed by hash: every occurrence of a window meets its equals in one task,
which decides exactly which windows came first.

Three stages, all keyed by hash or document:

* ``repeated_spans``: documents to spans whose hash occurs elsewhere too;
* ``first_windows``: the text of those spans to the windows that came first;
* ``marks``: both per document, from which ``removed_windows`` follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 1 << 19          # windows hashed at once, which bounds a task's memory
BATCH_SPANS = 1 << 19   # spans compared within a task before they are shuffled
POSITION_BITS = 8       # low bits of a gram's key that tell its place in the window
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPAN = "doc_id long, hash long, start int, count int"


def gram_keys(units: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit key for every run of ``gram`` (a power of two) units."""
    h = (units.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    size, factor = 1, int(MULTIPLIER)
    while size < gram:
        factor = factor * factor % 2**64 | 1
        h = h[:-size] * np.uint64(factor) + h[size:]
        size *= 2
    h ^= h >> np.uint64(32)
    h *= MULTIPLIER
    return h ^ (h >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def spans(units: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text index, start in the text, window count and hash of every span.

    ``bounds`` holds the texts' limits in ``units``; no window crosses them.
    """
    low = np.uint64((1 << POSITION_BITS) - 1)
    for lo in range(int(bounds[0]), int(bounds[-1]) - width + 1, STEP):
        part = units[lo:min(lo + STEP + width - 1, int(bounds[-1]))]
        n = len(part) - width + 1
        keys = gram_keys(part, gram)
        keys = (keys & ~low) | (np.arange(len(keys), dtype=np.uint64) & low)
        pick = sliding_min(keys, width - gram + 1)
        inside = np.ones(n, dtype=bool)
        ends = bounds[np.searchsorted(bounds, lo, "right"):np.searchsorted(bounds, lo + n + width, "left")] - lo
        for end in ends:
            inside[max(0, end - width + 1):max(0, end)] = False
        edge = np.flatnonzero(np.concatenate(([True], (pick[1:] != pick[:-1]) | (inside[1:] != inside[:-1]))))
        count = np.diff(np.append(edge, n))
        keep = inside[edge]
        edge, count = edge[keep], count[keep]
        text = np.searchsorted(bounds, edge + lo, "right") - 1
        yield text, edge + lo - bounds[text], count, (pick[edge] >> np.uint64(POSITION_BITS)).astype(np.int64)


def settle(found: list[tuple[np.ndarray, ...]], across: bool) -> pa.RecordBatch:
    """Spans ``(doc_id, hash, start, count)`` with what their own batch tells about them.

    ``repeats`` marks a hash that stands twice in the batch (``across``: in two
    documents). Only the first and last of such spans, with ``lot`` 0, must
    still meet the hash's other spans; the rest get lots of their own.
    """
    ids, h, start, count = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((ids, h))
    ids, h, start, count = ids[order], h[order], start[order], count[order]
    begin = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    size = np.diff(np.append(begin, len(h)))
    end = begin + size - 1
    repeats = np.repeat(ids[begin] != ids[end] if across else size > 1, size)
    lot = np.where(repeats, np.arange(1, len(h) + 1), 0)
    lot[begin] = lot[end] = 0
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(h), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
         pa.array(lot.astype(np.int32)), pa.array(repeats)],
        names=["doc_id", "hash", "start", "count", "lot", "repeats"])


def repeated_spans(docs: DataFrame, to_units: Callable, width: int, gram: int, across: bool) -> DataFrame:
    """Spans of ``docs(doc_id, text)`` whose hash another span has too (``across``: in another document).

    One shuffle by hash. Spans that repeat within a batch are known to repeat,
    so a passage that fills the corpus sends two rows a batch to the task of its
    hash, and the others spread over all tasks.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for text, start, count, h in spans(*to_units(batch.column("text")), width, gram):
                held.append((ids[text], h, start, count))
                size += len(h)
                if size >= BATCH_SPANS:
                    yield settle(held, across)
                    held, size = [], 0
        if size:
            yield settle(held, across)

    found = docs.mapInArrow(find, f"{SPAN}, lot int, repeats boolean")
    by_hash = "OVER (PARTITION BY hash, lot)"
    meets = f"min(doc_id) {by_hash} < max(doc_id) {by_hash}" if across else f"count(*) {by_hash} > 1"
    return found.withColumn("meets", F.expr(meets)).where("repeats OR meets").drop("lot", "repeats", "meets")


def flat(column: pa.ListArray, *fields: str) -> tuple[np.ndarray, list[pa.Array]]:
    """A list column's limits, and the named fields of all its structs in a row."""
    limits = column.offsets.to_numpy()
    rows = column.values.slice(limits[0], limits[-1] - limits[0])
    return limits - limits[0], [rows.field(f) for f in fields]


def span_texts(docs: DataFrame, spans_by_doc: DataFrame, cut: Callable, width: int) -> DataFrame:
    """The text of every repeated span: ``hash, doc_id, start, count, piece``.

    Copies of a smaller document's piece in the same batch are dropped before
    the shuffle, since they can't hold a first window.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("spans").is_valid()).sort_by("doc_id")
            limits, found = flat(batch.column("spans"), "hash", "start", "count")
            h, start, count = (f.to_numpy() for f in found)
            ends = (start + count + width - 1).tolist()
            starts = start.tolist()
            holder: dict[bytes, int] = {}
            pieces: list[bytes] = []
            keep: list[int] = []
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for k, (doc_id, text) in enumerate(zip(ids.tolist(), batch.column("text"))):
                get = cut(text.as_py())
                for i in range(limits[k], limits[k + 1]):
                    piece = get(starts[i], ends[i])
                    if holder.setdefault(piece, doc_id) == doc_id:
                        pieces.append(piece)
                        keep.append(i)
            at = np.array(keep, dtype=np.int64)
            owner = np.repeat(ids, np.diff(limits))
            for lo in range(0, len(at), 50_000):
                part = at[lo:lo + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[part]), pa.array(owner[part], pa.int64()), pa.array(start[part]), pa.array(count[part]),
                     pa.array(pieces[lo:lo + 50_000], pa.binary())],
                    names=["hash", "doc_id", "start", "count", "piece"])

    # a left join reads the documents as drop_repeats does, so both share one shuffle of them
    return (docs.select("doc_id", "text").join(spans_by_doc, "doc_id", "left")
            .mapInArrow(emit, "hash long, doc_id long, start int, count int, piece binary"))


def first_windows(pieces: DataFrame, decide: Callable, partitions: int) -> DataFrame:
    """``doc_id, start, count, first``: a byte per window of a span, 1 where the window came first.

    ``decide`` gets a task's rows in hash order, batch by batch.
    """
    return (pieces.repartition(partitions, "hash").sortWithinPartitions("hash", "doc_id", "start")
            .mapInArrow(decide, "doc_id long, start int, count int, first binary"))


def marks(repeated: DataFrame, first: DataFrame) -> DataFrame:
    """Per document, its repeated spans and the windows in them that came first."""
    both = repeated.select("doc_id", "start", "count", F.lit(None).cast("binary").alias("first")).unionByName(first)
    return both.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "first")).alias("marks"))


def covered(bounds: np.ndarray, width: int, marks: pa.ListArray) -> np.ndarray:
    """Which units of a row of texts, limited by ``bounds``, lie in a window that repeats an earlier one."""
    limits, (start, count, first) = flat(marks, "start", "count", "first")
    at = np.repeat(bounds[:-1], np.diff(limits)) + start.to_numpy()
    count = count.to_numpy().astype(np.int64)
    judged = first.is_valid().to_numpy(zero_copy_only=False)
    total = int(bounds[-1])
    edges = np.zeros(total + 1, dtype=np.int32)
    np.add.at(edges, at[~judged], 1)
    np.add.at(edges, (at + count)[~judged], -1)
    repeats = np.cumsum(edges[:total]) > 0
    flags = np.frombuffer(b"".join(first.drop_null().to_pylist()), np.uint8)
    size = count[judged]
    window = np.repeat(at[judged] - np.cumsum(size) + size, size) + np.arange(len(flags))
    repeats[window[flags == 1]] = False
    seen = np.concatenate((np.zeros(width, dtype=np.int32), np.cumsum(repeats, dtype=np.int32)))
    return seen[width:] > seen[:total]


def slices(batch: pa.RecordBatch, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < len(ends):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + size)))
        yield batch.slice(lo, hi - lo)
        lo = hi
