"""Find benchmark items inside documents, allowing for small edits.

Texts are compared in lower case with white space runs as one space. An item of
``m`` letters may differ by ``edit_share`` of ``m`` edits. By the q-gram lemma, a
stretch within ``e`` edits of the item shares at least ``m - q + 1 - q * e`` of
its ``q``-letter grams, all on diagonals at most ``e`` apart. So shared grams are
counted in overlapping bands of diagonals, two budgets wide, and only bands that
reach the bound are aligned. The alignment, banded too, decides.

Items shorter than ``MIN_LETTERS`` after this normalising must stand in a document
exactly, between word boundaries. Those shorter than ``Q`` letters are a common word or
two, so they match only documents that hold nothing else. Null and blank items match
nothing, nor do null documents. Repeated rows are searched each.

Grams that an item repeats, as in a line of dashes, tell little. As many of them as the
bound allows are left out of its count, and the bound is lowered by their number. Neighbouring bands are aligned together.

The items are sent to every task in blocks of at most ``block_bytes``; each
further block is a further pass over the documents, so any number of items works
in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 10
MIN_LETTERS = 40
EDIT_SHARE = 0.05
BLOCK_BYTES = 8_000_000
REPEATS = 4                 # times that an item may hold a gram for it to count
LEAST_BOUND = 4             # shared grams that an item needs at least, if it needs that many at all
MATCHES = 2_000_000         # pairs of equal grams that are counted at once
TABLE_BITS = 22


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def grams(data: np.ndarray) -> np.ndarray:
    """A key for the ``Q`` letters from each position: two overlapping eight-letter numbers mixed.

    Only the last 8 bits of a letter count here, which can add candidates but lose none."""
    h = data.astype(np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        h = (h[:-size] << np.uint64(8 * size)) | h[size:]
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h[:8 - Q] ^ (h[Q - 8:] >> np.uint64(7))


class Items:
    """The grams of a block of items, ready for lookup."""

    def __init__(self, items: list[tuple[object, str]], edit_share: float):
        texts = [(i, normal(t)) for i, t in items]
        self.whole = {}
        for i, t in texts:
            if 0 < len(t) < Q:
                self.whole.setdefault(t, []).append(i)
        texts = [(i, letters(t)) for i, t in texts if len(t) >= Q]
        self.ids = [i for i, _ in texts]
        self.texts = [t for _, t in texts]
        self.length = np.array([len(t) for _, t in texts], dtype=np.int64)
        budget = np.minimum((self.length * edit_share).astype(np.int64), (self.length - Q) // Q)
        self.budget = np.where(self.length < MIN_LETTERS, 0, budget)
        self.bound = self.length - Q + 1 - Q * self.budget
        keys, places = [], []
        for i, text in enumerate(self.texts):
            key = grams(text)
            _, which, times = np.unique(key, return_inverse=True, return_counts=True)
            dull = np.flatnonzero(times[which] > REPEATS)[:max(0, self.bound[i] - LEAST_BOUND)]
            telling = np.delete(np.arange(len(key)), dull)
            self.bound[i] -= len(dull)
            keys.append(key[telling])
            places.append(telling)
        self.key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        self.item = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        self.place = np.concatenate(places) if places else np.zeros(0, np.int64)
        order = np.argsort(self.key, kind="stable")
        self.key, self.item, self.place = self.key[order], self.item[order], self.place[order]
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[self.key >> np.uint64(64 - TABLE_BITS)] = True

    def candidates(self, data: np.ndarray) -> np.ndarray:
        """``item, band, bands`` of neighbouring bands that reach their item's bound."""
        none = np.zeros((0, 3), dtype=np.int64)
        if not self.ids or len(data) < Q:
            return none
        keys = grams(data)
        at = np.flatnonzero(self.table[keys >> np.uint64(64 - TABLE_BITS)])
        if len(at) < self.bound.min():
            return none
        # a stretch that holds an item holds the smallest bound of hits within the longest item's reach
        need, reach = int(self.bound.min()), int((self.length + self.budget).max())
        dense = np.flatnonzero(at[need - 1:] - at[:len(at) - need + 1] <= reach)
        if not len(dense):
            return none
        edges = np.zeros(len(at) + 1, dtype=np.int64)
        np.add.at(edges, dense, 1)
        np.add.at(edges, dense + need, -1)
        at = at[np.cumsum(edges[:-1]) > 0]
        lo, hi = np.searchsorted(self.key, keys[at], "left"), np.searchsorted(self.key, keys[at], "right")
        many = np.cumsum(hi - lo)
        found, first = [], 0
        while first < len(at):                  # parts overlap by the longest stretch, so each stretch is whole in one
            past = many[first - 1] if first else 0
            last = max(np.searchsorted(many, past + MATCHES, "right"), np.searchsorted(at, at[first] + 2 * reach, "right"))
            found.append(self.full_bands(at[first:last], lo[first:last], hi[first:last]))
            first = last if last >= len(at) else np.searchsorted(at, at[last] - reach, "left")
        pair = np.unique(np.concatenate(found, axis=1), axis=1)
        starts = np.flatnonzero(np.append(True, (np.diff(pair[0]) != 0) | (np.diff(pair[1]) != 1))) if pair.size else []
        return np.stack((pair[0][starts], pair[1][starts], np.diff(np.append(starts, pair.shape[1]))), axis=1) if pair.size else none

    def full_bands(self, at: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        many = hi - lo
        entry = np.repeat(lo - np.cumsum(many) + many, many) + np.arange(many.sum())
        item, place = self.item[entry], self.place[entry]
        band = (np.repeat(at, many) - place + self.length.max()) // (self.budget[item] + 1)      # never negative
        # band b holds the diagonals of steps b and b + 1, so neighbours overlap; an item's gram counts once
        bands, places = int(band.max(initial=0)) + 2, int(self.length.max()) + 1
        key = (item * bands + band + 1) * places + place            # bands from 1 on, so that b - 1 is no other item's
        key = np.sort(np.concatenate((key, key - places)))
        pair = key[np.append(True, key[1:] != key[:-1])[:len(key)]] // places
        starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
        item, band = np.divmod(pair[starts], bands)
        full = np.diff(np.append(starts, len(pair))) >= self.bound[item]
        return np.stack((item[full], band[full] - 1))


def banded_alignment(item: np.ndarray, data: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``data`` starting on diagonals
    ``low`` to ``low + width``, and where that stretch ends."""
    far = len(item) + len(data) + 1
    diagonals = np.arange(width + 1)
    start = low + diagonals
    cost = np.where((start >= 0) & (start <= len(data)), 0, far)
    padded = np.append(data, np.uint32(0))
    for i, letter in enumerate(item):
        at = low + i + diagonals
        inside = (at >= 0) & (at < len(data))
        step = cost + np.where(inside, padded[np.clip(at, 0, len(data))] != letter, far)
        step = np.minimum(step, np.append(cost[1:], far) + 1)           # a letter of the item left out
        cost = np.minimum.accumulate(step - diagonals) + diagonals      # letters of the document put in
    best = int(cost.argmin())
    return int(cost[best]), low + len(item) + best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` reaches across either end of a stretch."""
    def inside(at: int) -> bool:
        return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not inside(start) and not inside(end)


def leaks(text: str | None, items: Items) -> list[dict]:
    """Items found in a text, once each with the fewest edits; ``at`` is where the item ends in the normalised text."""
    text = normal(text)
    data = letters(text)
    best: dict[int, tuple[int, int]] = {}
    for item, band, bands in items.candidates(data).tolist():
        budget, length = int(items.budget[item]), len(items.texts[item])
        low = band * (budget + 1) - int(items.length.max())
        if length < MIN_LETTERS:
            ends = [low + d + length for d in range(bands + 1)]
            edits = next(((0, end) for end in ends if end >= length and stands_alone(text, end - length, end)
                          and np.array_equal(data[end - length:end], items.texts[item])), (1, 0))
        else:                                                   # paths may stray from the bands by the budget
            edits = banded_alignment(items.texts[item], data, low - budget, (bands + 1) * (budget + 1) + 2 * budget)
        if edits[0] <= budget and edits < best.get(item, (budget + 1, 0)):
            best[item] = edits
    if text in items.whole:
        return [{"item_id": i, "edits": 0, "at": len(text)} for i in items.whole[text]]
    return [{"item_id": items.ids[i], "edits": e, "at": at} for i, (e, at) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, edit_share: float, block_bytes: int) -> Iterator[Items]:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for b in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b)
        yield Items([(r.item_id, r.text) for r in part.select("item_id", "text").collect()], edit_share)


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, item_id, edits, at``: one row per document and benchmark item it holds."""
    found = None
    for items in item_blocks(benchmark, edit_share, block_bytes):
        sent = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(d, x["item_id"], x["edits"], x["at"]) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for x in leaks(t.as_py(), sent.value)]
                columns = zip(*rows) if rows else ([],) * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits", "at"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits long, at long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without those that hold a benchmark item. Nothing is shuffled."""
    for items in item_blocks(benchmark, edit_share, block_bytes):
        sent = spark.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not leaks(t.as_py(), sent.value) for t in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
