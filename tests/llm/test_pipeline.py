"""The whole corpus pipeline on a few odd documents, and on empty tables."""

import os

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, of string, removed_lines string"


def write(frame, folder, name):
    frame.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_odd_documents_without_labels(spark, scratch_dir):
    notice = "this made-up notice stands in many different texts of the test"
    question = "Which made-up river flows through the seven quiet towns of this invented question?"
    texts = [f"one fine day\n{notice}\nended", f"quite another text here\n{notice}\nbegan", None, "", "short", f"see: {question} The long one.",
             "one two three four five six seven eight", "One two three four five six seven eight", "-" * 2000]
    write(spark.createDataFrame([(i, t, None, "s", len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS), scratch_dir, "documents")
    write(spark.createDataFrame([], "doc_id long, quality int, toxic int"), scratch_dir, "labels")
    write(spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string"), scratch_dir, "benchmark")
    found = corpus_pipeline.run(spark, scratch_dir)
    kept = {r.doc_id for r in found.collect()}
    assert kept == {0, 1, 2, 4, 6, 8}           # 3 is as empty as 2, 5 holds the question, 7 differs from 6 in one capital


def test_empty_tables(spark, scratch_dir):
    write(spark.createDataFrame([], DOCS), scratch_dir, "documents")
    write(spark.createDataFrame([], "doc_id long, quality int, toxic int"), scratch_dir, "labels")
    write(spark.createDataFrame([], "item_id long, text string"), scratch_dir, "benchmark")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
