"""Score texts with a hierarchical Pitman-Yor language model over word pairs.

Tokens are words (A-Z lowered) and one end per text; the first token follows an
end. Every word is a restaurant whose customers are the words that followed it in
training, and all restaurants share one parent over single words. The chance of
``w`` after ``u`` is ``(c - d t + (s + d T) P(w)) / (s + C)``: ``c`` customers at
``t`` tables for ``w``, ``C`` and ``T`` for all of ``u``, and ``P`` the parent's
chance. Sweeps of Gibbs sampling seat the customers again and again, and the last
sweeps are averaged. A few sweeps at a time run within the tasks, each of which
knows all tables of the sweep before the first of them and its own changes since;
then the tasks' tables are added up for the parent and the next sweeps. So a
restaurant of any size can be spread over tasks. A pair seen once has one table
for certain and is never drawn.

Texts are split once, into parts of some megabytes. A part sends each of its
pairs once, however often it has it, and gets back what the model knows of it.

Nothing that grows with the texts is held in one place. Only words that make up
``1 / COMMON`` of the training tokens, hence at most ``COMMON`` of them, are sent
to the tasks; the others meet their totals in joins. Words are told apart by 63
bits of hash.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.shared_windows import MULTIPLIER, slices
from streamlake.session import job_dir

COMMON = 1 << 20
END = b"\n"         # no word holds white space
STRENGTH, DISCOUNT = 5.0, 0.5
SWEEPS, AVERAGED = 6, 3         # as many sweeps as are averaged run between two exchanges of totals
PAIR = ["prev", "word"]
PART_BYTES = 16_000_000
SHARD_TOKENS = 1 << 20          # training tokens for each group of pairs that is counted at once
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each write that ends meanwhile."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def saved(frame: DataFrame, path: str) -> DataFrame:
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def discard(spark: SparkSession, *folders: str) -> None:
    """Remove folders that this run has written and no longer reads."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct tokens (the end first), all texts' tokens as places among them, and the texts' limits."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)           # white space at either end leaves an empty word
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    limits = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
    bounds = before[limits] + np.arange(len(limits))
    found = words.filter(real).dictionary_encode()
    inner = np.ones(bounds[-1], dtype=bool)
    inner[bounds[1:] - 1] = False
    places = np.zeros(bounds[-1], dtype=np.int64)
    places[inner] = found.indices.to_numpy() + 1
    _, limits, letters = found.dictionary.buffers()
    ends, letters = np.frombuffer(limits or b"", dtype=np.int32)[:len(found.dictionary) + 1].tolist(), bytes(letters or b"")
    return [END, *(letters[lo:hi] for lo, hi in zip(ends, ends[1:]))], places, bounds


def hashes(words: list[bytes]) -> np.ndarray:
    """Negative numbers, so that common words can have the others."""
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) | np.uint64(1 << 63)).view(np.int64)


def codes(h: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Each hash's place in the sorted hashes ``common``, or else the hash."""
    if not len(common):
        return h
    at = np.minimum(np.searchsorted(common, h), len(common) - 1)
    return np.where(common[at] == h, at, h)


def split_texts(docs: DataFrame) -> DataFrame:
    """One row per part: its rows' ``doc_id`` and ``learned``, its distinct ``words`` by hash, and tokens as ``places`` among them."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, PART_BYTES) if part.num_rows):
            words, places, bounds = tokens(batch.column("text"))
            listed = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in ("doc_id", "learned")]
            held = [pa.array([a.tobytes()], pa.binary()) for a in (bounds, hashes(words), places.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(0, 1), *listed, *held],
                                             names=["part", "doc_id", "learned", "bounds", "words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "learned", "text").mapInArrow(
        split, f"part long, doc_id array<{kind}>, learned array<boolean>, bounds binary, words binary, places binary")


def opened(part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A part's words, places, limits of texts, and whether each token was learned from."""
    bounds = np.frombuffer(part["bounds"], dtype=np.int64)
    return (np.frombuffer(part["words"], dtype=np.int64), np.frombuffer(part["places"], dtype=np.int32).astype(np.int64),
            bounds, np.repeat(np.array(part["learned"], dtype=bool), np.diff(bounds)))


def each_part(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())


def token_counts(parts: DataFrame) -> DataFrame:
    """``word, n`` over all training texts, by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in each_part(batches):
            words, places, _, learned = opened(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array(np.bincount(places[learned], minlength=len(words)))], names=["word", "n"])

    return (parts.select("learned", "bounds", "words", "places").mapInArrow(count, "word long, n long")
            .where("n > 0").groupBy("word").agg(F.sum("n").alias("n")))


def with_previous(places: np.ndarray, size: int) -> np.ndarray:
    """Every token with the one before it, as one number."""
    return np.append(0, places[:-1]) * size + places        # a text's first token follows the end of the text before


def packed(values: np.ndarray, limits: np.ndarray) -> pa.Array:
    """The runs of ``values`` between ``limits`` as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(limits) - 1, [
        None, pa.py_buffer((limits * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """What ``packed`` gave, in one run."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(whole):
        return np.zeros(0, dtype=kind)
    limits = np.frombuffer(whole.buffers()[1], dtype=np.int32)[whole.offset:whole.offset + len(whole) + 1]
    return np.frombuffer(whole.buffers()[2] or b"", dtype=np.uint8)[limits[0]:limits[-1]].view(kind)


def distinct_pairs(part: dict, sent, shards: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's pairs in order, twice their count in training (plus one if other texts have them), and the shard of each."""
    words, places, _, learned = opened(part)
    size, (common, n_common) = len(words), sent.value
    each = np.sort(2 * with_previous(places, size) + ~learned)
    first = np.flatnonzero(np.append(True, each[1:] >> 1 != each[:-1] >> 1))
    found, last = each[first] >> 1, np.append(first[1:], len(each)) - 1
    count = 2 * np.add.reduceat(1 - (each & 1), first) + (each[last] & 1)
    # followers of a word stay together, unless they would crowd a shard
    code, spread = codes(words, common), np.ones(size, dtype=np.uint64)
    spread[code >= 0] += (4 * shards * n_common[code[code >= 0]] // max(total, 1)).astype(np.uint64)
    mixed = (words.view(np.uint64) * MULTIPLIER) >> np.uint64(20)
    prev, word = np.divmod(found, size)
    shard = (mixed[prev] + mixed[word] % spread[prev]) % np.uint64(shards)
    return found, count.astype(np.int32), shard.astype(np.min_scalar_type(shards))


def pair_counts(parts: DataFrame, sent, shards: int, total: int) -> DataFrame:
    """How often each word followed each other in training.

    Pairs seen more than once or in other texts too (``asked``) have a row ``prev, word,
    n, asked, parts, spots``: the parts to be told about the pair, and its place among
    their pairs when these are sorted by shard. If it was seen once, only those with other texts ask. Rows without
    ``prev`` count the remaining pairs seen once that begin (``after``) and end (``before``) with ``word``.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in each_part(batches):
            found, count, shard = distinct_pairs(part, sent, shards, total)
            code = codes(np.frombuffer(part["words"], dtype=np.int64), sent.value[0])
            order = np.argsort(shard, kind="stable")
            to, first = np.unique(shard[order], return_index=True)
            limits = np.append(first, len(order))
            prev, word = np.divmod(found[order], len(code))
            yield pa.RecordBatch.from_arrays(
                [pa.array(to.astype(np.int64)), pa.array(np.full(len(to), part["part"])), pa.array(first),
                 *(packed(a, limits) for a in (code[prev], code[word], count[order]))], names=["shard", "part", "first", *PAIR, "n"])

    def add_up(shard: pa.Table) -> pa.Table:
        prev, word, n = (joined(shard.column(c), t) for c, t in (("prev", np.int64), ("word", np.int64), ("n", np.int32)))
        sizes = pc.binary_length(shard.column("n")).to_numpy() // 4
        part = np.repeat(shard.column("part").to_numpy(), sizes)
        spot = (np.arange(len(n)) + np.repeat(shard.column("first").to_numpy() - np.cumsum(sizes) + sizes, sizes)).astype(np.int32)
        order = np.lexsort((word, prev))
        prev, word, n, part, spot = prev[order], word[order], n[order], part[order], spot[order]
        new = np.append(True, (prev[1:] != prev[:-1]) | (word[1:] != word[:-1]))
        first = np.flatnonzero(new)
        prev, word, count = prev[first], word[first], np.add.reduceat((n >> 1).astype(np.int64), first)
        other = n & 1 == 1
        asked = np.logical_or.reduceat(other, first)
        told = (count > 1) | (count == 1) & asked
        tell = told[np.cumsum(new) - 1] & ((count > 1)[np.cumsum(new) - 1] | other)
        limits = np.append(0, np.cumsum(np.add.reduceat(tell.astype(np.int64), first)[told]))
        rows = pa.table([prev[told], word[told], count[told], asked[told],
                         *(packed(a[tell], limits) for a in (part, spot))],
                        names=[*PAIR, "n", "asked", "parts", "spots"])
        once = (count == 1) & ~asked
        words, at = np.unique(np.concatenate((prev[once], word[once])), return_inverse=True)
        after, before = (np.bincount(a, minlength=len(words)) for a in np.split(at, 2))
        sums = pa.table([words, after, before], names=["word", "after", "before"])
        return pa.concat_tables([rows, sums], promote_options="default").select([*PAIR, "n", "asked", "parts", "spots", "after", "before"])

    return (parts.select("part", "learned", "bounds", "words", "places")
            .mapInArrow(deal, "shard long, part long, first long, prev binary, word binary, n binary").groupBy("shard")
            .applyInArrow(add_up, "prev long, word long, n long, asked boolean, parts binary, spots binary, after long, before long"))


def seat(customers: np.ndarray, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take one after another, where ``opening`` weighs a new table.

    Until the next new table the seats are drawn as from an urn, so the wait for
    it is geometric with a beta-distributed chance and is drawn at once.
    """
    tables = np.minimum(customers, 1)
    left, seated = np.flatnonzero(customers > 1), np.ones(int((customers > 1).sum()))
    while len(left):
        chance = np.clip(rng.beta(opening[left], seated - DISCOUNT * tables[left]), 1e-18, 1 - 1e-12)
        seated = seated + np.floor(np.log(1 - rng.random(len(left))) / np.log1p(-chance)) + 1
        more = seated <= customers[left]
        left, seated = left[more], seated[more]
        tables[left] += 1
    return tables


def seat_parent(words: DataFrame, opening: float, seed: int) -> DataFrame:
    """``words`` with ``top``, the parent's tables for each, averaged over as many sweeps as the restaurants then make."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng((seed, TaskContext.get().partitionId()))
        for b in batches:
            served = b.column("served").to_numpy()
            top = sum(seat(served, np.full(len(served), opening), rng) for _ in range(AVERAGED)) / AVERAGED
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(top, pa.float64())], names=[*b.schema.names, "top"])

    return words.mapInArrow(draw, ", ".join(f"{c} {t}" for c, t in words.dtypes) + ", top double")


def seat_pairs(pairs: DataFrame, seed: int) -> DataFrame:
    """``pairs`` after some sweeps: ``t`` tables now, and ``sat`` summed over the sweeps.

    Takes each pair's ``t`` tables so far, all ``tables`` of ``prev`` at that time, and
    the parent's ``chance`` of ``word``.
    """
    kept = [c for c in pairs.columns if c not in ("t", "sat", "tables", "chance")]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng((seed, TaskContext.get().partitionId()))
        for b in batches:
            n, before, tables, chance = (b.column(c).to_numpy() for c in ("n", "t", "tables", "chance"))
            prevs, at = np.unique(b.column("prev").to_numpy(), return_inverse=True)
            now, sat = before, np.zeros(len(n), dtype=np.int64)
            for _ in range(AVERAGED):
                changed = np.bincount(at, now - before, len(prevs))[at]
                now = seat(n, (STRENGTH + DISCOUNT * (tables + changed)) * chance, rng)
                sat += now
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(now), pa.array(sat)], names=[*kept, "t", "sat"])

    types = dict(pairs.dtypes)
    return pairs.mapInArrow(draw, ", ".join(f"{c} {types[c]}" for c in kept) + ", t long, sat long")


def with_totals(pairs: DataFrame, words: DataFrame, of_prev: list[Column], of_word: list[Column]) -> DataFrame:
    """``pairs`` with columns of both their words, null for words not in ``words``."""
    prev, word = words.select(F.col("word").alias("prev"), *of_prev), words.select("word", *of_word)
    common = (pairs.where("prev >= 0 AND word >= 0").join(F.broadcast(prev.where("prev >= 0")), "prev", "left")
              .join(F.broadcast(word.where("word >= 0")), "word", "left"))
    # by prev last, which leaves a word's followers together
    return common.unionByName(pairs.where("prev < 0 OR word < 0").join(word, "word", "left").join(prev, "prev", "left"))


def word_totals(pairs: DataFrame, once: DataFrame | None) -> DataFrame:
    """Per word: how often it stood (``n``), and how many pairs begin (``tables``) and end (``served``) with it.

    ``after`` and ``before`` are those of them that were seen once.
    """
    names = ["n", "after", "before", "tables", "served"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def summed() -> pa.RecordBatch:
            prev, word, n = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in (*PAIR, "n"))
            words, at = np.unique(np.concatenate((prev, word)), return_inverse=True)
            first, second, size = at[:len(prev)], at[len(prev):], len(words)
            sums = (np.bincount(second, n, size), np.bincount(first[n == 1], minlength=size), np.bincount(second[n == 1], minlength=size),
                    np.bincount(first, minlength=size), np.bincount(second, minlength=size))
            return pa.RecordBatch.from_arrays([pa.array(words), *(pa.array(s.astype(np.int64)) for s in sums)], names=["word", *names])

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= 1 << 21:
                yield summed()
                held, rows = [], 0
        if rows:
            yield summed()

    found = pairs.select(*PAIR, "n").mapInArrow(add_up, "word long, " + ", ".join(f"{c} long" for c in names))
    if once is not None:
        found = found.unionByName(once.select("word", F.col("before").alias("n"), "after", "before",
                                              F.col("after").alias("tables"), F.col("before").alias("served")))
    return found.groupBy("word").agg(*(F.sum(c).alias(c) for c in names))


def learn(pairs: DataFrame, work: str, once: DataFrame | None = None) -> tuple[DataFrame, DataFrame, float]:
    """Seat all customers. ``once`` counts pairs seen once that are not among ``pairs``: ``word, after, before``.

    Returns the words with their count ``n``, the parent's chance ``p`` and the weight
    ``o`` of new tables after them; the pairs seen more than once with the sum ``sat``
    of their tables over the averaged sweeps; and the parent's chance of a word never seen.
    """
    spark, none, work = pairs.sparkSession, F.lit(0).cast("long"), f"{work}/{uuid.uuid4().hex}"
    words = saved(word_totals(pairs, once), f"{work}/words")
    distinct = top = words.count()
    crowded = pairs.where("n > 1").select(*PAIR, "n", F.lit(1).cast("long").alias("t"), none.alias("sat"))
    for turn in range(SWEEPS // AVERAGED):
        words = saved(seat_parent(words, (STRENGTH + DISCOUNT * top) / (distinct + 1), 2 * turn), f"{work}/parent-{turn}")
        discard(spark, f"{work}/parent-{turn - 1}" if turn else f"{work}/words")
        top, served = words.agg(F.coalesce(F.sum("top"), F.lit(0.0)), F.coalesce(F.sum("served"), none)).first()
        unseen = (STRENGTH + DISCOUNT * top) / (distinct + 1) / (STRENGTH + served)
        chance = (F.col("served") - DISCOUNT * F.col("top")) / (STRENGTH + served) + unseen
        given = with_totals(crowded, words, [F.col("tables")], [chance.alias("chance")])
        crowded = saved(seat_pairs(given, 2 * turn + 1), f"{work}/tables-{turn}")
        if turn:
            discard(spark, f"{work}/tables-{turn - 1}")
        moved = crowded.select("word", none.alias("t"), none.alias("sat"), F.col("t").alias("come")).unionByName(
            crowded.select(F.col("prev").alias("word"), "t", "sat", none.alias("come")))
        moved = moved.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("t", "sat", "come")))
        more = {c: F.coalesce(c, none) for c in ("t", "sat", "come")}
        words = words.join(moved, "word", "left").select(
            "word", "n", "after", "before", (F.col("after") + more["t"]).alias("tables"), (F.col("before") + more["come"]).alias("served"),
            chance.alias("p"), (STRENGTH + DISCOUNT * (F.col("after") + more["sat"] / AVERAGED)).alias("o"))
        if turn < SWEEPS // AVERAGED - 1:
            words = words.drop("p", "o")
    learned = saved(words.select("word", "n", "p", "o"), f"{work}/learned")
    discard(spark, f"{work}/parent-{turn}")
    return learned, crowded.drop("t"), unseen


def chance_of(n, sat, guests, o, p):
    """The chance of a pair seen ``n`` times, for columns as for arrays."""
    return (n + o * p - sat * (DISCOUNT / AVERAGED)) / (guests + STRENGTH)


def chances(asked: DataFrame, words: DataFrame, unseen: float) -> DataFrame:
    """``asked`` (with ``prev, word, n, sat``) with the ``chance`` of each pair."""
    given = with_totals(asked, words, [F.col("n").alias("guests"), "o"], ["p"])
    chance = chance_of(F.col("n"), F.col("sat"), F.coalesce("guests", F.lit(0)), F.coalesce("o", F.lit(STRENGTH)), F.coalesce("p", F.lit(unseen)))
    return given.select(*(c for c in asked.columns if c not in ("n", "sat")), chance.alias("chance"))


def letters(told: DataFrame) -> DataFrame:
    """What each of the ``parts`` is told about its ``spots``: few rows with many values of every other column, as doubles."""
    names = [c for c in told.columns if c not in ("parts", "spots")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sorted_out() -> pa.RecordBatch:
            part, spot, *values = (np.concatenate(column) for column in zip(*held))
            order = np.argsort(part, kind="stable")
            to, first = np.unique(part[order], return_index=True)
            limits = np.append(first, len(order))
            return pa.RecordBatch.from_arrays([pa.array(to), *(packed(a[order], limits) for a in (spot, *values))], names=["part", "spots", *names])

        for b in batches:
            lengths = pc.binary_length(b.column("spots")).to_numpy() // 4
            held.append([joined(b.column("parts"), np.int64), joined(b.column("spots"), np.int32),
                         *(np.repeat(b.column(c).to_numpy().astype(np.float64), lengths) for c in names)])
            size += len(held[-1][0])
            if size >= 1 << 21:
                yield sorted_out()
                held, size = [], 0
        if size:
            yield sorted_out()

    return told.mapInArrow(write, "part long, spots binary, " + ", ".join(f"{c} binary" for c in names))


def part_words(parts: DataFrame, sent) -> DataFrame:
    """``word, parts, spots`` for the distinct words of every part, each with one part and its place there."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in each_part(batches):
            word = codes(np.frombuffer(part["words"], dtype=np.int64), sent.value[0])
            limits = np.arange(len(word) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word), packed(np.full(len(word), part["part"]), limits), packed(limits[:-1].astype(np.int32), limits)],
                names=["word", "parts", "spots"])

    return parts.select("part", "words").mapInArrow(listed, "word long, parts binary, spots binary")


def score(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where ``training`` is true.

    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row per input
    row. ``base_score`` adds one to every word's count instead. A null text counts as
    empty: only its end is scored.
    """
    work = job_dir(spark, "language_model")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(training, F.lit(False)).alias("learned"), "text")
    with shuffles_dropped(spark):
        parts = saved(split_texts(docs), f"{work}/parts")
        counts = saved(token_counts(parts), f"{work}/counts")
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        common = counts.where(F.col("n") * COMMON >= total).orderBy("word").toArrow()            # COMMON words at most
        sent = spark.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("word", "n")))
        discard(spark, f"{work}/counts")
        shards = int(total) // SHARD_TOKENS + 1
        found = saved(pair_counts(parts, sent, shards, total), f"{work}/pairs")
        pairs, once = found.where("prev IS NOT NULL").drop("after", "before"), found.where("prev IS NULL")
        words, crowded, unseen = learn(pairs, f"{work}/model", once)
        single = pairs.where("n = 1").select("parts", "spots", "n", F.lit(AVERAGED).cast("long").alias("sat"))
        known = crowded.join(pairs.where("n > 1").select(*PAIR, "parts", "spots"), PAIR).select("parts", "spots", "n", "sat")
        of_pairs = saved(letters(known.unionByName(single)), f"{work}/of_pairs")
        discard(spark, f"{work}/pairs")
        of_words = saved(letters(part_words(parts, sent).join(words, "word").drop("word")), f"{work}/of_words")
        discard(spark, f"{work}/model")
    per_token = math.log10(total + distinct + 1)

    def add_up(part: pa.Table, told: pa.Table) -> pa.Table:
        words, places, bounds, learned = opened(row := part.to_pylist()[0])
        n, o, p = np.zeros(len(words)), np.full(len(words), STRENGTH), np.full(len(words), unseen)
        of_pair = pc.is_valid(told.column("sat"))
        of_pairs, of_words = told.filter(of_pair), told.filter(pc.invert(of_pair))
        at = joined(of_words.column("spots"), np.int32)
        n[at], o[at], p[at] = (joined(of_words.column(c), np.float64) for c in ("n", "o", "p"))
        pairs, _, shard = distinct_pairs(row, sent, shards, total)
        known, tables = np.full(len(pairs), -1.0), np.zeros(len(pairs))
        at = np.argsort(shard, kind="stable")[joined(of_pairs.column("spots"), np.int32)]
        known[at], tables[at] = (joined(of_pairs.column(c), np.float64) for c in ("n", "sat"))
        # a training text's pair of which nothing is told was seen once, in that text; any other text's was never seen
        at, before = np.unique(with_previous(places, len(words)), return_inverse=True)[1], np.append(0, places[:-1])
        told_of = known[at] > 0
        chance = chance_of(np.where(told_of, known[at], learned), np.where(told_of, tables[at], learned * AVERAGED), n[before], o[before], p[places])
        length = np.diff(bounds)
        sums = [np.add.reduceat(v, bounds[:-1]) for v in ((n > 0).astype(np.int64)[places], np.log10(n + 1)[places], np.log10(chance))]
        return pa.table([part.column("doc_id").combine_chunks().flatten(), length, sums[0], np.full(len(length), total),
                         sums[1] - length * per_token, sums[2]],
                        names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return parts.groupBy("part").cogroup(of_pairs.unionByName(of_words, allowMissingColumns=True).groupBy("part")).applyInArrow(
        add_up, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
