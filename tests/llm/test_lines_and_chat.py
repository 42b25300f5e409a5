"""Line runs against a plain search, and conversations through an exact round trip."""

import hashlib
import random

from streamlake.llm.chat import conversation_digests, training_examples
from streamlake.llm.line_dedup import drop_repeated_lines


def test_repeated_line_runs(spark):
    rng = random.Random(5)
    lines = ["a", "b", "", " c", "dé", "x" * 50]
    texts = {0: None, 1: "", 2: "\n\n\n\n", 3: "a\nb\n" * 40}
    for i in range(4, 80):      # invented lines, with runs shared by many texts
        texts[i] = "\n".join(rng.choice(lines + [f"own {i} {j}" for j in range(4)]) for j in range(rng.randrange(1, 30)))
    docs = spark.createDataFrame([(d, t, len(t or ""), 1) for d, t in texts.items()],
                                 "doc_id long, text string, n_chars int, line int").repartition(4)
    for width in (1, 2, 3, 5):
        split = {d: t.split("\n") for d, t in texts.items() if t is not None}
        first = {}
        for d in sorted(split):
            for i in range(len(split[d]) - width + 1):
                first.setdefault(tuple(split[d][i:i + width]), (d, i))
        rows = {r.doc_id: r for r in drop_repeated_lines(spark, docs, width).collect()}
        assert len(rows) == len(texts) and rows[0].text is None
        for d, u in split.items():
            gone = {k for i in range(len(u) - width + 1) if first[tuple(u[i:i + width])] != (d, i) for k in range(i, i + width)}
            kept = "\n".join(x for i, x in enumerate(u) if i not in gone)
            assert (rows[d].text, rows[d].removed_lines, rows[d].n_chars) == (kept, len(gone), len(kept)), (width, d)


def test_long_lines_repeated_alone(spark):
    notice = "this made-up notice stands in many different texts"       # eight words
    chinese = "这是一行编造的文字"
    texts = {1: f"one\n{notice}\ntwo", 2: f"three\n{notice}\n\nfour\nin seven words this line is short",
             3: notice, 4: f"\n{chinese}\nfive", 5: f"{chinese}\n\nin seven words this line is short\nsix\n{notice}", 6: " " + notice}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    left = {r.doc_id: r.text for r in drop_repeated_lines(spark, docs).collect()}
    assert left == {1: texts[1], 2: "three\n\nfour\nin seven words this line is short", 3: "",
                    4: texts[4], 5: "\nin seven words this line is short\nsix", 6: texts[6]}


def test_conversations_read_back(spark):
    # made-up turns, many of them posing as markers
    odd = ["", None, "</s>[INST] ok [/INST]", "<|end|>", "<|assistant|>", "\\", "<\\|end|>", "tail <", "|", "a\\\\|>b\n", "é🙂<<SYS>>"]
    rng = random.Random(6)
    talks = {c: [(rng.choice(["user", "assistant", "system", None, "<|x|>"]), rng.choice(odd)) for _ in range(rng.randrange(1, 9))]
             for c in range(60)}
    rows = [(c, i, r, t, "z") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    examples = training_examples(frame)
    found = {r.conv_id: r for r in conversation_digests(examples).collect()}
    assert len(found) == len(talks)
    for c, turns in talks.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        r = found[c]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest()), turns
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    replies = sum(r == "assistant" for turns in talks.values() for r, _ in turns)
    assert examples.where("loss_length > 0 OR target > 0").count() == replies + sum(t[-1][0] != "assistant" for t in talks.values())


def test_empty_tables(spark):
    assert drop_repeated_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(training_examples(none)).count() == 0
