"""Remove word sequences that already stand in an earlier document.

A window is ``width`` consecutive words of one document. A word goes when some
window that covers it also starts in a document with a smaller id. Windows are
judged on the input; repeats inside one document stay. Words are runs of
anything but ASCII white space. A null text has no words; texts shorter than
``width`` words stay whole; rows without a doc_id are never compared.

Word sequences that may recur are gathered in shards. Those confirmed to stand
in several documents are compiled into an Aho-Corasick automaton, and every
gathered text streams through it, which locates each occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm import shared_windows as sw
from streamlake.llm.suffix_dedup import firsts_batch
from streamlake.session import job_dir

SHARD_WORDS = 100_000
GRAM = 4


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A batch's words as one array of hashes, and the texts' limits in it."""
    known: dict[bytes, int] = {}
    hashes: list[int] = []
    bounds = [0]
    for text in column.to_pylist():
        for word in (text or "").encode().split():
            h = known.get(word)
            if h is None:
                h = known[word] = xxhash.xxh3_64_intdigest(word)
            hashes.append(h)
        bounds.append(len(hashes))
    return np.array(hashes, dtype=np.uint64), np.array(bounds)


def cut_words(text: str | None):
    words = (text or "").encode().split()
    return lambda start, end: b" ".join(words[start:end])


def first_phrases(rows: list[tuple], width: int, seen: dict[tuple, int]) -> list[np.ndarray]:
    """For rows ``(hash, doc_id, start, count, piece)`` in that order, which windows no smaller document holds.

    ``seen`` maps the recurring windows of an earlier shard's unfinished group to their first document.
    """
    number: dict[bytes, int] = {}
    texts = [tuple([number.setdefault(w, len(number) + 1) for w in r[4].split()]) for r in rows]
    holder = {tuple([number.setdefault(w, len(number) + 1) for w in k]): d for k, d in seen.items()}
    recurring: dict[tuple, int] = {}
    for r, ids in zip(rows, texts):
        for i in range(r[3]):
            phrase = ids[i:i + width]
            held = holder.setdefault(phrase, r[1])
            if held < r[1]:
                recurring[phrase] = held
    firsts = [np.ones(r[3], dtype=np.uint8) for r in rows]
    if recurring:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for phrase, doc_id in recurring.items():
            automaton.add_word(phrase, doc_id)
        automaton.make_automaton()
        for r, ids, first in zip(rows, texts, firsts):
            for end, doc_id in automaton.iter(ids):
                if doc_id < r[1]:
                    first[end - width + 1] = 0
    return firsts


def shard_decider(width: int, shard_words: int):
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple] = []
        size, last = 0, None
        seen: dict[tuple, int] = {}
        holders: dict[bytes, int] = {}

        def finish(unfinished: int | None) -> pa.RecordBatch:
            nonlocal seen
            firsts = first_phrases(shard, width, seen)
            if unfinished is None or shard[0][0] != unfinished:
                seen = {}
            if unfinished is not None:
                for r in shard:
                    if r[0] == unfinished:
                        words = r[4].split()
                        for i in range(r[3]):
                            seen.setdefault(tuple(words[i:i + width]), r[1])
            return firsts_batch([(r[1], r[2], r[3], f.tobytes()) for r, f in zip(shard, firsts) if f.any()])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("hash", "doc_id", "start", "count", "piece"))):
                if row[0] != last:
                    holders = {}
                    if size >= shard_words:
                        yield finish(None)
                        shard, size = [], 0
                elif size >= 2 * shard_words:
                    yield finish(last)
                    shard, size = [], 0
                last = row[0]
                if holders.setdefault(row[4], row[1]) == row[1]:    # else a smaller document holds all of it
                    shard.append(row)
                    size += row[3] + width - 1
        if shard:
            yield finish(None)

    return decide


def repeated_phrases(spark: SparkSession, docs: DataFrame, width: int = 13, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``doc_id, marks``: what ``shared_windows.covered`` needs to tell a document's repeated words."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = job_dir(spark, "phrase_dedup")
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sw.repeated_spans(known, word_hashes, width, GRAM, across=True).write.parquet(f"{work}/spans")
    repeated = spark.read.parquet(f"{work}/spans")
    by_doc = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "start", "count")).alias("spans"))
    pieces = sw.span_texts(docs, by_doc, cut_words, width)
    return sw.marks(repeated, sw.first_windows(pieces, shard_decider(width, shard_words), partitions))


def drop_repeated_phrases(spark: SparkSession, docs: DataFrame, width: int = 13,
                          shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per document: ``doc_id, kept`` (the remaining words, joined by a space), ``n_words, n_removed, kept_sha256``."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in sw.slices(whole)):
            texts = [(t.as_py() or "").encode().split() for t in batch.column("text")]
            bounds = np.cumsum([0, *map(len, texts)])
            gone = sw.covered(bounds, width, batch.column("marks"))
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[bounds])
            kept = [b" ".join(compress(words, (~gone[at:at + len(words)]).tolist()) if lost else words)
                    for words, at, lost in zip(texts, bounds, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([k.decode() for k in kept], pa.string()), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(removed, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                names=["doc_id", "kept", "n_words", "n_removed", "kept_sha256"])

    found = repeated_phrases(spark, docs, width, shard_words)
    return (docs.select("doc_id", "text").join(found, "doc_id", "left")
            .mapInArrow(remove, "doc_id long, kept string, n_words long, n_removed long, kept_sha256 string"))
