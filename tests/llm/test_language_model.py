"""Counts and base scores against plain sums, and the model on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlake.llm import language_model


@pytest.mark.parametrize("common", [1 << 20, 60])
def test_scores(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)       # 60 sends most words through the join
    rng = random.Random(4)
    stems = {e: [f"{rng.choice('bcdfg')}{i}{e}" for i in range(400)] for e in ("ion", "ung", "ité")}
    texts = [None, "", " "]
    for i in range(600):        # invented texts in three made-up languages
        e = rng.choice(list(stems))
        texts.append(" ".join(rng.choice([f"The{e}", stems[e][int(400 * rng.random() ** 3)]]) for _ in range(rng.randrange(60))))
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(4)
    split = [(t or "").lower().split() + ["\n"] for t in texts]
    count = Counter(w for i, ws in enumerate(split) if i % 4 for w in ws)
    total, distinct = sum(count.values()), len(count)
    rows = language_model.score(spark, docs, F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = split[r.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in count for w in ws), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
    held_out = [r for r in rows if r.doc_id % 4 == 0]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)       # log scores are negative


def test_rare_words_keep_their_followers(spark):
    # made-up words, each rare and with the same ending, that always stand in the same pairs
    lines = [" ".join(f"a{i}ing b{i}ing" for i in range(n, n + 40)) for n in range(0, 2000, 40)] * 3
    same, other = "a7ing b7ing a900ing b900ing", "a7ing b900ing a900ing b7ing"
    docs = spark.createDataFrame(list(enumerate([same, other, *lines])), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score(spark, docs, F.col("doc_id") > 1).collect()}
    assert found[0] > found[1] + 2


def test_chances_of_all_words_add_up(spark, tmp_path):
    counts = np.random.default_rng(1).poisson(0.7, (30, 30)) ** 6
    pairs = spark.createDataFrame([(i - 9, j - 9, int(n), True) for (i, j), n in np.ndenumerate(counts) if n],
                                  "prev long, word long, n long, asked boolean")
    words, crowded, unseen = language_model.learn(pairs, str(tmp_path))
    known = {(r.prev, r.word): (r.n, r.sat) for r in crowded.collect()}
    known |= {(r.prev, r.word): (1, language_model.AVERAGED) for r in pairs.where("n = 1").collect()}
    asked = spark.createDataFrame([(i, j, *known.get((i, j), (0, 0))) for i in range(-9, 21) for j in range(-9, 22)],
                                  "prev long, word long, n long, sat long")       # the last word is never seen
    guests = dict(zip(range(-9, 21), counts.sum(axis=1)))
    words = words.drop("n").join(spark.createDataFrame([(w, int(n)) for w, n in guests.items()], "word long, n long"), "word")
    sums = language_model.chances(asked, words, unseen).groupBy("prev").agg(F.sum("chance").alias("sum"), F.min("chance").alias("least"))
    for r in sums.collect():
        assert r.sum == pytest.approx(1, abs=1e-9) and r.least > 0


def test_tables_follow_the_seating_rule():
    rng = np.random.default_rng(2)
    found = language_model.seat(np.full(40_000, 12), np.full(40_000, 1.5), rng).mean()
    tables = np.ones(40_000)
    for seated in range(1, 12):
        tables += rng.random(40_000) < 1.5 / (1.5 + seated - language_model.DISCOUNT * tables)
    assert found == pytest.approx(tables.mean(), abs=0.05)


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(spark, none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = language_model.score(spark, one, F.lit(False)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, 0)


def test_rows_without_or_with_equal_ids_stay_apart(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (7, "a"), (7, "a"), (8, "a b c d")], "doc_id long, text string")
    rows = language_model.score(spark, docs, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (0, 3), (7, 2), (7, 2), (8, 5)]


def test_little_is_left_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "job_dir", lambda *_: str(tmp_path))
    rng = random.Random(5)
    texts = [" ".join(f"word{int(3000 * rng.random() ** 3)}" for _ in range(400)) for _ in range(500)]      # made-up words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(language_model.score(spark, docs, F.col("doc_id") % 7 != 2).collect()) == len(texts)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts))
