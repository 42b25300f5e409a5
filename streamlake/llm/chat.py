"""Format conversations as training examples, one for every assistant turn.

Each assistant turn becomes an example of its own: all turns before it as
context, and only its own text trainable. A turn is written as
``<|role|>text<|end|>``. Control strings inside a text or role get a backslash
after their first character, and backslashes are doubled, so no text can pose as
a marker and every text can be read back exactly.

Turns are ordered by ``turn``, then role, then text. A null role or text counts
as empty. Turns after the last assistant turn, or a conversation without one, go
into a final example with nothing to train on, so that no turn is lost. An
example repeats its context, so the output grows with the square of a
conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
# strings that chat tokenizers read as control tokens
CONTROLS = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def escape(text: Column) -> Column:
    quoted = "|".join(f"\\Q{c[0]}\\E(?=\\Q{c[1:]}\\E)" for c in CONTROLS)
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({quoted})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, target, text, loss_start, loss_length``: characters of ``text`` from ``loss_start`` (0-based) are trainable.

    ``target`` is the trained turn's place in the conversation, from 1; the final
    example without a reply has the number of turns plus one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns") + 1), lambda i: F.when(
        i <= F.size("turns"), F.get("turns", i - 1)["reply"]).otherwise(~F.element_at("turns", -1)["reply"]))
    examples = written.select("conv_id", "turns", F.explode(places).alias("target"))
    own = F.get("turns", F.col("target") - 1)
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("target") - 1),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return (examples.select("conv_id", "target", F.concat(context, F.coalesce(own["head"], F.lit(""))).alias("context"),
                            own["body"].alias("body"))
            .select("conv_id", "target",
                    F.concat("context", F.coalesce(F.concat("body", F.lit(END)), F.lit(""))).alias("text"),
                    F.length("context").alias("loss_start"), F.coalesce(F.length("body"), F.lit(0)).alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The ``role, text`` turns that a formatted text holds."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(3)), "|>", 1)).alias("role"),
        unescape(F.substr(p, F.length(F.substring_index(p, "|>", 1)) + 3)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trainable text, both read back from the examples."""
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "target").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("target", loss.alias("loss")))).alias("losses"))
    return talks.select("conv_id", read_turns(F.col("whole")).alias("turns"), "formatted_chars",
                        F.array_join("losses.loss", "").alias("loss")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
