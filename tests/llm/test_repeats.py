"""Repeated strings and phrases against a plain search over every window."""

import hashlib
import random

import numpy as np

from streamlake.llm.phrase_dedup import drop_repeated_phrases
from streamlake.llm.shared_windows import settle
from streamlake.llm.suffix_dedup import drop_repeated_strings


def covered_by_repeats(units: dict[int, list], width: int, across: bool) -> dict[int, list[bool]]:
    first: dict[tuple, tuple[int, int]] = {}
    for doc_id in sorted(units):
        for i in range(len(units[doc_id]) - width + 1):
            first.setdefault(tuple(units[doc_id][i:i + width]), (doc_id, i))
    gone = {d: [False] * len(u) for d, u in units.items()}
    for doc_id, u in units.items():
        for i in range(len(u) - width + 1):
            holder = first[tuple(u[i:i + width])]
            if holder[0] < doc_id or not across and holder < (doc_id, i):
                gone[doc_id][i:i + width] = [True] * width
    return gone


def made_up_texts(rng: random.Random) -> dict[int, str | None]:
    """Invented texts: shared passages, near copies, periodic text, short, empty and null ones."""
    words = ["ab", "cé", "dog", "of", "the", "x\x00y", "löng" * 3, "🙂"]
    passage = [" ".join(rng.choices(words, k=rng.randrange(10, 90))) for _ in range(6)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "z" * 700, 4: "the of " * 90, 5: "z" * 99}
    for i in range(6, 70):
        own = " ".join(rng.choices(words, k=rng.randrange(0, 40)))
        texts[i * 3] = own + rng.choice(["", " ", "\n", "q"]) + rng.choice(passage) + " " + own[:rng.randrange(200)]
    for i in range(70, 110):
        texts[i * 3 + 1] = passage[0] + rng.choice(["", " end", "!"])
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, hash string").repartition(5)


def test_removed_strings(spark):
    texts = made_up_texts(random.Random(1))
    data = {d: list((t or "").encode()) for d, t in texts.items()}
    gone = covered_by_repeats(data, 100, across=False)
    for shard_bytes in (200_000, 300):
        rows = {r.doc_id: r for r in drop_repeated_strings(spark, frame(spark, texts), shard_bytes=shard_bytes).collect()}
        assert len(rows) == len(texts)
        for d, u in data.items():
            kept = bytes(b for b, g in zip(u, gone[d]) if not g)
            runs = sum(g and not (i and gone[d][i - 1]) for i, g in enumerate(gone[d]))
            r = rows[d]
            assert (r.n_bytes, r.n_removed, r.n_spans) == (len(u), sum(gone[d]), runs), d
            assert r.kept == kept and r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_removed_phrases(spark):
    texts = made_up_texts(random.Random(2))
    data = {d: (t or "").encode().split() for d, t in texts.items()}
    gone = covered_by_repeats(data, 13, across=True)
    for shard_words in (100_000, 40):
        rows = {r.doc_id: r for r in drop_repeated_phrases(spark, frame(spark, texts), shard_words=shard_words).collect()}
        assert len(rows) == len(texts)
        for d, u in data.items():
            kept = b" ".join(w for w, g in zip(u, gone[d]) if not g)
            r = rows[d]
            assert (r.n_words, r.n_removed) == (len(u), sum(gone[d])), d
            assert r.kept.encode() == kept and r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_crowded_passage_spreads_over_tasks():
    """Of a passage's many copies in a batch, two must meet its copies elsewhere."""
    ids = np.array([7, 3, 5, 5, 9, 9, 9])
    h = np.array([1, 1, 1, 2, 3, 3, 3])
    at = np.arange(7)
    for across, repeating, waiting in ((False, {1, 3}, 5), (True, {1}, 6)):
        found = settle([(ids[:4], h[:4], at[:4], at[:4]), (ids[4:], h[4:], at[4:], at[4:])], across).to_pylist()
        assert {r["hash"] for r in found if r["repeats"]} == repeating
        assert sum(r["lot"] == 0 for r in found) == waiting
        assert sorted((r["doc_id"], r["hash"], r["start"]) for r in found) == sorted(zip(ids, h, at))


def test_no_documents(spark):
    none = frame(spark, {0: None}).where("false")
    assert drop_repeated_strings(spark, none).count() == drop_repeated_phrases(spark, none).count() == 0
