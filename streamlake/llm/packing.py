"""Pack tokenized documents into as few training sequences as possible.

Documents are cut into pieces no longer than a sequence. The pieces are dealt into
groups of a bounded size, and each group is packed by best-fit decreasing: the longest
piece first, always into the fullest sequence that still has room.

Dual-feasible functions then bound how few sequences the group could do with. Such a
function rates lengths so that whatever fits into one sequence adds up to at most 1.
A group that needs no more than its bound is finished. Otherwise it keeps all
sequences but its emptiest ones, as many as the gap is wide. The pieces of those
meet the ones from other groups in fewer groups, which are packed again, until a
single group is left.

Every row is packed, repeated ones too, and all of its columns are kept. A null text
counts as empty and gives one piece with only the end token. Empty tables give no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import ceil
from struct import pack as packed_bytes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlake.session import job_dir

GROUP = 10_000              # pieces that one task packs
KNOWN_WORDS = 500_000       # words whose tokens a worker remembers
BATCH_BYTES = 16 << 20        # text that is tokenized at once
PLAIN = re.compile("[a-z]+")
# ASCII punctuation but the apostrophe, which may begin parts like 's
PUNCTUATION = r"[!-&(-/:-@\[-`{-~]"


class WordTokenizer:
    """Token ids of whole texts, with every distinct word tokenized once.

    Only for tokenizers whose tokens never reach across white space. If the tokenizer
    also parts letters from punctuation and lowers them, the parts are the words, and its
    model gets plain letters directly, as normalizing and splitting take most of the time.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        normal = self.tokenizer.normalizer.normalize_str("Letters.,9") if self.tokenizer.normalizer else ""
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) if self.tokenizer.pre_tokenizer else []
        self.parted = [part for part, _ in parts] == ["letters", ".,", "9"]

    def learn(self, words: list[str]) -> None:
        plain = [word for word in words if self.parted and PLAIN.fullmatch(word)]
        found = [[token.id for token in self.model.tokenize(word)] for word in plain]
        others = list(set(words).difference(plain))
        found += [one.ids for one in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self.known.update((word, packed_bytes(f"<{len(ids)}I", *ids)) for word, ids in zip(plain + others, found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of ``texts`` in a row, and how many each text has."""
        words = pc.replace_substring(texts, "\n", " ")
        if self.parted:
            parted = pc.replace_substring_regex(words, rf"([\pL\pN])({PUNCTUATION})", r"\1 \2")
            parted = pc.replace_substring_regex(parted, rf"({PUNCTUATION})([\pL\pN])", r"\1 \2")
            for control in self.controls:
                parted = pc.if_else(pc.match_substring(texts, control), words, parted)
            words = parted
        words = pc.split_pattern(words, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.parted:
            distinct = [word.lower() if word.isascii() and word.isalpha() else word for word in distinct]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        self.learn(list({word for word in distinct if word not in self.known}))
        ids = list(map(self.known.__getitem__, distinct))
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        word = coded.indices.to_numpy()
        sizes = size[word]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        place = np.repeat((np.cumsum(size) - size)[word] - ends[:-1], sizes) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), dtype="<u4")[place], np.diff(ends[words.offsets.to_numpy()])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, definition: str, end: int, longest: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's tokens and then ``end``, cut after every ``longest``.

    ``definition`` is the tokenizer's JSON text. ``ids`` holds 4 little-endian bytes for each token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            part = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
            for lo, hi in pairwise([*np.unique(part, return_index=True)[1].tolist(), len(texts)]):
                ids, size = tokenizer.encode(texts[lo:hi])
                ids, size = np.insert(ids, np.cumsum(size), end), size + 1
                pieces = -(-size // longest)
                doc = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(size[doc] - piece * longest, longest)
                ends = pa.py_buffer(np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(lo + doc)), "piece": piece.astype(np.int32), "start": piece * longest,
                    "length": length, "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, ends, pa.py_buffer(ids.astype("<u4"))])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fewest(counts: np.ndarray, functions: int = 50) -> float:
    """A number of sequences that pieces can't do without, unrounded; ``counts[n]`` pieces have length ``n``.

    The capacity is the greatest length that ``counts`` has a place for.
    """
    capacity = len(counts) - 1
    length = np.arange(capacity + 1)
    bounds = []
    for k in range(1, functions + 1):           # rounds a length down to a multiple of 1/k, on a finer scale
        scaled = (k + 1) * length
        bounds.append(counts @ np.where(scaled % capacity == 0, length / capacity, scaled // capacity / k))
    # counts lengths within ``small`` of the capacity as whole sequences, and those below ``small`` as nothing
    small = np.arange(capacity // 2 + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * length)
    before = np.where(small > 0, total[small - 1], 0)
    bounds.append(np.max(number[-1] - number[capacity - small] + (total[capacity - small] - before) / capacity))
    return float(max(bounds))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence, numbered from 0, and its place in it."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0                               # bit r of rooms: some sequence has room for r more tokens
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, into, n = capacity, n, n + 1
        sequence[i], offset[i] = into, capacity - room
        if room > length:
            with_room[room - length].append(into)
            rooms |= 1 << (room - length)
    return sequence, offset


def arranged(capacity: int, turn: int, only: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs one group; unless it is the ``only`` one, its emptiest sequences stay unsettled if there is a gap."""
    def arrange(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = pc.struct_field(rows.column("piece"), "length").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        gap = len(filled) - fewest(np.bincount(lengths, minlength=capacity + 1))
        settled = np.ones(len(filled), dtype=bool)
        if not only:
            settled[np.argsort(filled, kind="stable")[:ceil(gap - 1e-6)]] = False
        number = ((turn << 32) + key[0].as_py() << 24) + sequence
        return (rows.select(["piece", "nth"]).append_column("settled", pa.array(settled[sequence]))
                .append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)))
    return arrange


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is from 1 to ``capacity``."""
    work = job_dir(spark, "packing")
    (pieces.select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("nth"))
     .write.parquet(f"{work}/pieces"))
    left = spark.read.parquet(f"{work}/pieces")
    result = left.withColumns({"settled": F.lit(True), "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    finished, turn, groups = [], 0, 0
    while groups != 1:
        groups = max(1, ceil(left.count() / group))
        dealt = left.select("piece", "nth", F.pmod(F.xxhash64("nth", F.lit(turn)), F.lit(groups)).alias("group"))
        dealt.groupBy("group").applyInArrow(arranged(capacity, turn, groups == 1), result).write.parquet(f"{work}/{turn}")
        packed = spark.read.schema(result).parquet(f"{work}/{turn}")
        finished.append(packed.where("settled"))
        left, turn = packed.where("not settled"), turn + 1
    whole = finished[0]
    for more in finished[1:]:
        whole = whole.unionByName(more)
    return whole.select("piece.*", "sequence_id", "offset")
