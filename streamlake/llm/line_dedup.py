"""Delete runs of lines that already stand earlier in the corpus.

Every line gets a number in the order of its hash, and a document becomes a
sequence of such numbers. Prefix doubling ranks the sequence's suffixes: a rank
by the first ``h`` lines and the rank ``h`` lines further on give the rank by
``2h`` lines. Suffixes of equal rank form an interval of the suffix array whose
common prefix is at least that deep. Doubling stops once the depth reaches
``min_lines``, as deeper rounds only reorder suffixes inside an interval. In
each interval the earliest suffix (smallest doc_id, then position) stays. The
``min_lines`` lines of every other are marked, and neighbouring marks join into
the maximal repeated run, which is deleted.

A single line that stands earlier is deleted too if it has at least
``LONG_LINE`` words, too many to be anything but a copy: licence lines, notices,
and texts that are one line. Shorter ones, such as blank lines, braces and common
headings, go only within a run. In scripts written without spaces each character
counts as a word.

Lines are judged on the input and compared exactly, by 128 bits of hash. Lines
that occur once can't be in a repeated run and drop out before the first round.
A null text stays null. Rows without a doc_id keep their text. A text that is
deleted whole becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlake.session import job_dir

PLACE = ["doc_id", "line"]
LONG_LINE = 8
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def has_words(text: str, least: int) -> Column:
    """Whether column ``text`` has at least ``least`` words; reads no further than those."""
    return F.col(text).rlike(rf"^\s*+(?:(?:[{UNSPACED}]|[^\s{UNSPACED}]++)\s*+){{{least}}}")


def numbered_before(counts: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Per row, how many of ``n`` come before it in its group."""
    before = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))


def line_ranks(lines: DataFrame) -> DataFrame:
    """``doc_id, line, rank, long`` for lines that occur more than once; a rank is 1 + the lines of smaller hash."""
    ids = (lines.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1")
           .withColumn("bucket", F.shiftright("h1", 48)))
    totals = ids.groupBy("bucket").agg(F.sum("n").alias("n")).withColumn("all", F.lit(1))     # 65,536 rows at most
    offsets = numbered_before(totals, "all", ["bucket"]).select("bucket", F.col("before").alias("offset"))
    ranked = numbered_before(ids, "bucket", ["h1", "h2"]).join(offsets, "bucket").select(
        "h1", "h2", (F.col("offset") + F.col("before") + 1).alias("rank"))
    return lines.join(ranked, ["h1", "h2"]).select(*PLACE, "rank", "long")


def doubled(ranks: DataFrame, step: int) -> DataFrame:
    """Rank suffixes by ``step`` more lines; those whose further lines occur once drop out."""
    further = ranks.select("doc_id", (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
    pairs = ranks.join(further, PLACE)
    counts = pairs.groupBy("rank", "next").agg(F.count("*").alias("n"))
    ranked = numbered_before(counts, "rank", ["next"]).where("n > 1").select(
        "rank", "next", (F.col("rank") + F.col("before")).alias("deeper"))
    return pairs.join(ranked, ["rank", "next"]).select(*PLACE, F.col("deeper").alias("rank"))


def later_places(ranks: DataFrame) -> DataFrame:
    """``doc_id, line`` of all suffixes but the earliest of each rank."""
    first = ranks.groupBy("rank").agg(F.min(F.struct(*PLACE)).alias("first"))
    return ranks.join(first, "rank").where(F.struct(*PLACE) > F.col("first")).select(*PLACE)


def repeated_lines(spark: SparkSession, docs: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    """``doc_id, lines``: the sorted numbers (from 0) of the lines to delete."""
    work = job_dir(spark, "line_dedup")
    (docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
     .select(*PLACE, F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"),
             has_words("text", long_line).alias("long"))
     .write.parquet(f"{work}/lines"))
    ranks, depth = line_ranks(spark.read.parquet(f"{work}/lines")), 1
    while True:
        ranks.write.parquet(f"{work}/ranks-{depth}")
        ranks = spark.read.parquet(f"{work}/ranks-{depth}")
        if depth == min_lines:
            break
        step = min(depth, min_lines - depth)
        ranks, depth = doubled(ranks, step), depth + step
    runs = later_places(ranks).select("doc_id", F.explode(F.sequence("line", F.col("line") + min_lines - 1)).alias("line"))
    alone = later_places(spark.read.parquet(f"{work}/ranks-1").where("long"))
    return runs.unionByName(alone).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_lines: int = 2, long_line: int = LONG_LINE) -> DataFrame:
    """``docs`` without repeated runs of at least ``min_lines`` lines or one line of at least ``long_line`` words.

    They are deleted from ``text``; ``n_chars``, if there, follows.
    The last column, ``removed_lines``, counts the deleted lines; it replaces one of that name.
    Rows with equal doc_id are taken for one document, and lose the same lines.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    taken = "_" * max(map(len, names))              # longer than every column's name
    found = repeated_lines(spark, docs, min_lines, long_line).select(F.col("doc_id").alias(f"of{taken}"), F.col("lines").alias(f"gone{taken}"))
    of, gone = map(F.col, found.columns)
    joined = docs.select(names).join(found, F.col("doc_id") == of, "left")
    lines = F.split("text", "\n")
    # the stretches between deleted lines, so that a long text is cut in one pass
    stretches = F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(-1)), gone).alias("after"),
                     F.concat(gone, F.array(F.size(lines))).alias("until")),
        lambda s: F.slice(lines, s["after"] + 2, s["until"] - s["after"] - 1))
    kept = F.when(of.isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    cut = joined.select(*[kept.alias(c) if c == "text" else F.col(c) for c in names],
                        F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"))
    if "n_chars" not in names:
        return cut
    length = F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
