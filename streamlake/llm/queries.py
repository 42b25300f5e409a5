"""The corpus operators over the landed tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm import (
    decontamination, language_model, line_dedup, packing, phrase_dedup, pieces, simhash, suffix_dedup, toxicity, vector_graph)
from streamlake.session import prepare


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that stand earlier in the corpus."""
    found = suffix_dedup.drop_repeated_strings(spark, table(spark, data_dir, "documents"), width=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word sequences that stand in an earlier document."""
    found = phrase_dedup.drop_repeated_phrases(spark, table(spark, data_dir, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's 3-word-shingle fingerprint and its group at 2 or fewer differing bits."""
    found = simhash.near_duplicates(spark, table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", "fingerprint", "component_id")


def repeated_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without runs of two or more lines, or single long lines, that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(spark, table(spark, data_dir, "documents"), min_lines=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels of three quarters of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(spark, docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.with_scores(spark, docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, with up to one edit in twenty letters."""
    return decontamination.find_leaks(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def piece_model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives its text back."""
    docs, model = table(spark, data_dir, "documents"), piece_model()
    return pieces.round_trips(spark, docs, model).select("doc_id", F.size("ids").alias("n_ids"), "ids", "same")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability, learned from six sevenths of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    found = language_model.score(spark, table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest rows of every hundredth embedding."""
    rows = table(spark, data_dir, "embeddings")
    return vector_graph.search(vector_graph.build(spark, rows, 10), rows.where("vec_id % 100 = 0"), 10)


SEQUENCE_TOKENS = 2048


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of each tokenized document lies in training sequences of 2,048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        pieces = packing.tokenize(table(spark, data_dir, "documents"), file.read(), end=0, longest=SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(spark, digests, SEQUENCE_TOKENS)
