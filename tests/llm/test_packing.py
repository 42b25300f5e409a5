"""Packed sequences against their limits, and tokens against the tokenizer on whole texts."""

import os
from itertools import combinations_with_replacement
from math import ceil
from struct import unpack

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlake.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    texts = ["It's 12 o'clock,\n\nisn't   it? CAFÉ café", None, "", " ", "\t\x1c x y", "ΑΣ σας", "a<|endoftext|>b", "word " * 3000, "😀" * 700]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, None, "x"), (None, "no id", "x")]
    with open(PATH) as f:
        definition = f.read()
    got = packing.tokenize(spark.createDataFrame(rows, "doc_id long, text string, ids string"), definition, end=0, longest=500).collect()
    whole = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        parts = sorted({(r.piece, r.start, r.length, bytes(r.ids)) for r in got if r.doc_id == i})
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert [p[1] for p in parts] == [500 * p[0] for p in parts]
        ids = b"".join(p[3] for p in parts)
        assert list(unpack(f"<{len(ids) // 4}I", ids)) == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p[2] == len(p[3]) // 4 == 500 for p in parts[:-1])
    assert sum(r.doc_id == 1 for r in got) == 2 and sum(r.doc_id is None for r in got) == 1


def fewest_by_trying(lengths, capacity):
    """The least number of sequences, by trying every way."""
    best = len(lengths)

    def add(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                rest = list(rooms)
                rest.remove(room)
                add(i + 1, rest + [room - lengths[i]])
        add(i + 1, rooms + [capacity - lengths[i]])

    add(0, [])
    return best


def test_bound_never_exceeds_the_least_number():
    for lengths in combinations_with_replacement(range(1, 11), 5):
        least = fewest_by_trying(lengths, 10)
        bound = packing.fewest(np.bincount(lengths, minlength=11))
        assert ceil(bound - 1e-9) <= least <= packing.best_fit(np.array(lengths), 10)[0].max() + 1


@pytest.mark.parametrize("group", [10_000, 150])
def test_sequences_are_gapless_and_nearly_as_few_as_can_be(spark, group):
    rng = np.random.default_rng(5)
    lengths = np.minimum(rng.lognormal(4, 1.2, 4000).astype(int) + 1, 512).tolist() + [260] * 31
    pieces = spark.createDataFrame([(i // 2, n, "same", 0) for i, n in enumerate(lengths)], "doc_id long, length long, piece string, nth int")
    got = packing.pack(spark, pieces.repartition(7), 512, group=group)
    assert got.columns == ["doc_id", "length", "piece", "nth", "sequence_id", "offset"]
    assert got.select(*pieces.columns).exceptAll(pieces).count() == 0 and got.count() == len(lengths)
    sequences = {}
    for r in got.collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 512
    least = ceil(packing.fewest(np.bincount(lengths, minlength=513)) - 1e-9)
    assert least <= len(sequences) <= least + 2


def test_no_pieces(spark):
    none = spark.createDataFrame([], "doc_id long, length long")
    assert packing.pack(spark, none, 10).count() == 0
