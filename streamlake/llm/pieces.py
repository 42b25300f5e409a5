"""Encode texts into a SentencePiece BPE model's ids, and decode them exactly.

A piece never holds a space after another letter, so text falls into marked
words: spaces and the word after them. The distinct words of a batch are sorted,
which makes neighbours paths of one trie walked depth first. The forward pass
keeps, for every prefix, the last piece of its encoding, and each word starts
from what it shares with the word before. As in the Viterbi algorithm, the state
at a prefix follows from earlier states alone. A BPE model orders merges instead
of adding up scores, so the step that a sum of scores would decide is decided by
the merges: a piece may follow another if merging the two texts gives just these
two pieces, and exactly one piece fits at every prefix.

Letters without a piece become byte pieces, a literal U+2581 among them. A null
text encodes to null, an empty one to no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

MARK = "▁"
KNOWN_WORDS = 500_000       # words whose ids a task keeps between batches


class Pieces:
    """A model's pieces, with the space itself in place of its mark."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        data = []
        self.byte_ids = [0] * 256
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                data.append(bytes([value]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                data.append(b"")
            else:
                piece = piece.replace(MARK, " ")
                self.ids[piece], self.score[piece] = i, sp.get_score(i)
                data.append(piece.encode())
        self.bytes = pa.array(data, pa.binary())
        self.longest = max(map(len, self.ids), default=1)
        joined = any("\n" in p and len(p) > 1 for p in self.ids)
        self.words = re.compile(r" *[^ ]+| +" if joined else r"\n| *[^ \n]+| +")
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def follows(self, left: str, right: str) -> bool:
        fits = self.fits.get((left, right))
        if fits is None:
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            fits = self.fits[left, right] = self.merged(left + right) == [left, right]
        return fits

    def learn(self, words: list[str]) -> None:
        """Encode sorted distinct words, each from the prefix it shares with the last."""
        ids, follows, longest = self.ids, self.follows, self.longest
        before, last = "", [""]         # last[i]: the last piece of the first i letters' encoding
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if (piece in ids or start == end - 1) and (not start or follows(last[start], piece)):
                        break
                last.append(piece)
            before, end, path = word, len(word), []
            while end:
                piece = last[end]
                i = ids.get(piece)
                path += [i] if i is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.known[word] = path[::-1]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        split = [None if t is None else self.words.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        self.learn(sorted({w for words in split if words for w in words if w not in known}))
        return [None if words is None else np.array([i for w in words for i in known[w]], dtype=np.int32) for words in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that the ids of each row stand for, after the space that every text but an empty one begins with."""
        found = self.bytes.take(ids.flatten())                      # lies in one piece, in the order of the ids
        ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy()))[ids.offsets.to_numpy()].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2] or pa.py_buffer(b"")])


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """One per Python worker, so that what it has learned serves all its tasks."""
    return Pieces(model)


def small_parts(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for lo in range(0, batch.num_rows, rows):
        yield batch.slice(lo, rows)


def encode(spark: SparkSession, docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids``."""
    sent = spark.sparkContext.broadcast(model)      # a model file, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(sent.value)
        for batch in (part for whole in batches for part in small_parts(whole)):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(pieces.encode(batch.column("text").to_pylist()), pa.list_(pa.int32()))],
                names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(spark: SparkSession, encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, text``: the texts that ``encode`` was given."""
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(sent.value)
        for batch in (part for whole in batches for part in small_parts(whole)):
            ids = pa.array(batch.column("ids").to_pylist(), pa.list_(pa.int32()))       # with offsets of its own
            texts = [text.decode(errors="replace")[1:] if given else None
                     for text, given in zip(pieces.decode(ids).to_pylist(), ids.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trips(spark: SparkSession, docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, same``: whether decoding the ids gives the text back."""
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(sent.value)
        for batch in (part for whole in batches for part in small_parts(whole)):
            texts = batch.column("text")
            ids = pa.array(pieces.encode(texts.to_pylist()), pa.list_(pa.int32()))
            spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
            same = pc.fill_null(pc.equal(pieces.decode(ids), spaced.cast(pa.binary())), True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, same], names=["doc_id", "ids", "same"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, same boolean")
