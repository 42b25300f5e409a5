"""Toxicity on held-out texts, benchmark leaks by planted copies, and piece ids against the SentencePiece library."""

import os
import random
import re
import time

import pytest
import sentencepiece

from streamlake.llm import decontamination, pieces, toxicity

WORDS = ["river", "stone", "la", "maison", "über", "of", "the", "lamp", "quiet", "seven", "window", "green", "paper", "und"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "é"]) for _ in range(n))


def test_toxic_texts_are_found_and_others_stay(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):        # invented texts; "grobble" stands for an insult
        toxic = i % 5 == 0
        text = sentence(rng, rng.randrange(5, 200)) + (" You GROBBLE, you. " if toxic else "") + sentence(rng, 9)
        rows.append((i, text, int(toxic), 0.5))
    rows += [(900, None, None, 0.1), (901, "", None, 0.1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    docs, labels = frame.select("doc_id", "text", "score"), frame.select("doc_id", "toxic")
    model = toxicity.train(spark, docs, labels.where("doc_id % 3 > 0"))
    found = {r.doc_id: r.score for r in toxicity.with_scores(spark, docs, model).collect()}
    assert len(found) == len(rows)
    for i, _, toxic, _ in rows:
        assert 0 <= found[i] <= 1 and (found[i] >= toxicity.THRESHOLD) == bool(toxic), i
    kept = toxicity.drop_toxic(spark, docs, model)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 180
    unknown = toxicity.train(spark, docs, labels.where("doc_id < 0"))
    assert toxicity.drop_toxic(spark, docs, unknown).count() == len(rows)


def test_leaks_with_edits(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.randrange(8, 60))) for i in range(50)] + [(98, None), (99, "of the lamp")]
    rows, planted = [], set()
    for i in range(300):
        text = sentence(rng, rng.randrange(0, 300))
        if i % 3 == 0:      # a made-up leak: letters changed, added and dropped within the budget
            item, copy = items[rng.randrange(50)]
            letters = list(copy.upper())
            for _ in range(rng.randrange(int(len(copy) * decontamination.EDIT_SHARE))):
                at = rng.choice([k for k, c in enumerate(letters) if c not in " \n"])
                letters[at:at + 1] = rng.choice([["#"], [letters[at], "#"], ["#"]])
            text += "\n " + "".join(letters).replace(" ", "  ") + " " + sentence(rng, 20)
            planted.add((i, item))
        if re.search(r"\bof the lamp\b", " ".join(text.lower().split())):
            planted.add((i, 99))
        rows.append((i, text, "x"))
    rows += [(300, None, "x"), (301, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (8_000_000, 3000):
        found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark, docs, benchmark, block_bytes=block).collect()}
        assert found == planted
        kept = {r.doc_id for r in decontamination.drop_leaks(spark, docs, benchmark, block_bytes=block).collect()}
        assert kept == {r[0] for r in rows} - {d for d, _ in planted}
    assert decontamination.find_leaks(spark, docs, benchmark.where("false")).count() == 0


def fewest_edits(item, text):
    """Edits between ``item`` and the stretch of ``text`` that is nearest to it, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_leaks_are_those_within_the_edit_budget():
    rng = random.Random(9)
    dull = ["-" * 50, "ab" * 30, "what is this? " + "-" * 60 + " name three rivers of the north", "日本語の長い文章です" * 5]
    texts = [sentence(rng, 8)[:rng.randrange(40, 70)].strip() for _ in range(8)] + dull
    items = decontamination.Items(list(enumerate(texts)), 0.05)
    found = 0
    for _ in range(250):
        i = rng.randrange(len(texts))
        copy = list(texts[i])
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "q", "ж", "-a"])
        text = sentence(rng, 4) + " " + "".join(copy) + rng.choice(["", "-" * 30, " ab" * 9]) + sentence(rng, 3)
        got = {x["item_id"]: x["edits"] for x in decontamination.leaks(text, items)}
        clean = decontamination.normal(text)
        edits = {k: fewest_edits(decontamination.normal(t), clean) for k, t in enumerate(texts)}
        assert got == {k: e for k, e in edits.items() if e <= int(len(decontamination.normal(texts[k])) * 0.05)}
        found += len(got)
    assert found > 100


def test_short_items_stand_between_word_boundaries():
    items = decontamination.Items(enumerate(["What is 2+2?", "yes", "name a river", "ab ab ab ab ab ab"]), 0.05)
    cases = {"So what  is 2+2? 4": [0], "what is 2+3?": [], "Yes": [1], "yes it is": [], "surname a river": [], "name a riverbed": [],
             "(name a river)": [2], "name a river": [2], "x ab ab ab ab ab ab ab": [3], "": []}
    assert {t: [x["item_id"] for x in decontamination.leaks(t, items)] for t in cases} == cases


def test_repetitive_texts_take_seconds():
    items = decontamination.Items([(1, "name three rivers of the north " + "-" * 80 + " and then three of the south")], 0.05)
    start = time.process_time()
    assert decontamination.leaks("-" * 1_000_000, items) == []
    assert time.process_time() - start < 10


def test_piece_ids(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = pieces.read_model(os.path.join(folder, "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(9)
    texts = [None, "", " ", "\n\n a  b", "a" * 3000, "日本語 テスト🙂", "<s> </s>", "x = {y:  1}\t\n    return", "\x00"]
    texts += ["".join(rng.choice("ab  etnshr\n.ié1") for _ in range(rng.randrange(80))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate([*texts, "▁ mark▁"])), "doc_id long, text string").repartition(4)
    rows = pieces.decode(spark, pieces.encode(spark, docs, model), model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.text == ([*texts, "▁ mark▁"])[r.doc_id]
        if r.text is not None and "▁" not in r.text:
            assert r.ids == library.encode(r.text)
    assert pieces.round_trips(spark, docs, model).where("NOT same").count() == 0
