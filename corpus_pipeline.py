"""Clean the ``documents`` table for language-model training, stage by stage.

``STAGES`` lists ``(name, function)`` in order. Each function takes ``(spark,
docs, data_dir)`` and returns the documents it keeps, which the next one reads
back from Parquet. The last returns piece ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm import decontamination, line_dedup, pieces, simhash, toxicity
from streamlake.llm.queries import piece_model, table
from streamlake.session import job_dir, prepare


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = toxicity.train(spark, docs, table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(spark, docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(spark, docs, min_lines=2).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    groups = simhash.near_duplicates(spark, docs, shingle=3, radius=2)
    others = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_leaks(spark, docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encode(spark, docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = table(prepare(spark), data_dir, "documents")
    work = job_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
