"""Fingerprints by a bit-by-bit count, and groups by comparing every two documents."""

import random

import xxhash

from streamlake.llm.simhash import near_duplicates


def plain_fingerprint(text, n=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "AbC", "ß"]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    texts = [None, "", "  ", "one", "One two", *base]
    for b in base * 25:         # made-up near copies: a few words changed, or none
        w = b.split(" ")
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = rng.choice(words)
        texts.append(" ".join(w))
    prints = [plain_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            low = min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= low < label[i]
            label[i] = min(low, label[i])
    assert len(set(label)) < len(set(prints))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bits int").repartition(4)
    for parts, block in ((4, 50_000), (8, 3), (1, 7)):
        rows = near_duplicates(spark, docs, parts=parts, block=block).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.fingerprint == f"{prints[r.doc_id]:016x}"
            assert r.component_id == label[r.doc_id]


def test_no_documents(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
