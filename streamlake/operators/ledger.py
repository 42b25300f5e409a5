"""Transactions, the coins they spend and the coins they make, from raw feed messages.

A transaction is a distinct hash, and its first admitted message tells all about it. The
nested inputs and outputs are read with their exact JSON types: an address must be a
string, and amounts and positions whole numbers of at most 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.functions import txjson as J
from streamlake.operators.transactions import admission_outcome


def whole_number(v: Column) -> Column:
    """A JSON number without fraction or exponent that fits 64 bits, else NULL."""
    return F.when(J.kind(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def number(v: Column) -> Column:
    return F.when(J.kind(v).rlike(J.NUMBER_KIND), F.try_variant_get(v, "$", "double"))


def coins(v: Column, inside: str) -> Column:
    """The elements of a JSON array as coins; their members are found at ``inside``."""
    def coin(element: Column) -> Column:
        spent = [whole_number(J.member(element, f"{inside}.{name}")) for name in ("tx_index", "n")]
        return F.struct(J.strict_string(J.member(element, f"{inside}.addr")).alias("address"),
                        whole_number(J.member(element, f"{inside}.value")).alias("value"),
                        spent[0].alias("spent_tx_index"), spent[1].alias("spent_n"))
    return F.transform(F.try_variant_get(v, "$", "array<variant>"), coin)


def read_messages(messages: DataFrame) -> DataFrame:
    """One row per message: its transaction, or why it gives none (``reason``, with the text in ``value``)."""
    v = F.col("_v")
    outcome = admission_outcome(v)
    tx_hash = J.strict_string(J.member(v, "$.x.hash"))
    reason = F.when(outcome != "admitted", outcome).when(tx_hash.isNull(), "hash_not_text")
    staged = messages.select("msg_id", "received_at", "value", J.parse(F.col("value")).alias("_v")).withColumn("reason", reason)
    return staged.select(
        "msg_id", "received_at", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), tx_hash).alias("tx_hash"), whole_number(J.member(v, "$.x.tx_index")).alias("tx_index"),
        number(J.member(v, "$.x.fee")).alias("fee"), number(J.member(v, "$.x.size")).alias("size"),
        coins(J.member(v, "$.x.inputs"), "$.prev_out").alias("inputs"), coins(J.member(v, "$.x.out"), "$").alias("outputs"))


def first_messages(read: DataFrame) -> DataFrame:
    """The first message of each transaction by ``(received_at, msg_id)``."""
    columns = [c for c in read.columns if c not in ("tx_hash", "reason", "value")]
    order = ["received_at", "msg_id"]
    first = F.min(F.struct(*order, *[c for c in columns if c not in order])).alias("first")
    return read.where("reason IS NULL").groupBy("tx_hash").agg(first).select("tx_hash", *[F.col("first")[c].alias(c) for c in columns])


def expanded(transactions: DataFrame, side: str) -> DataFrame:
    """One row per element of ``side`` (``inputs`` or ``outputs``), numbered from 0."""
    return transactions.select("tx_hash", "msg_id", "received_at", F.posexplode(side).alias("position", "coin")).select(
        "tx_hash", "msg_id", "received_at", "position", "coin.*")


def shared_funding(inputs: DataFrame) -> DataFrame:
    """``src, dst``: every input address and the smallest one that funds the same transaction."""
    named = inputs.where("address != ''").groupBy("tx_hash").agg(F.collect_set("address").alias("together"))
    return named.select(F.array_min("together").alias("src"), F.explode("together").alias("dst")).distinct()


def flows(inputs: DataFrame, outputs: DataFrame, wallets: DataFrame) -> DataFrame:
    """Payments between wallets, without what returns to the payer.

    Sums are formed per transaction first, so that two busy wallets spread over many tasks.
    """
    owner = wallets.select("address", "wallet")
    payers = inputs.where("address != ''").groupBy("tx_hash").agg(F.min("address").alias("address")).join(owner, "address").select(
        "tx_hash", F.col("wallet").alias("from_wallet"))
    paid = outputs.where("address != ''").join(owner, "address", "left").select(
        "tx_hash", F.coalesce("wallet", "address").alias("to_wallet"), F.coalesce("value", F.lit(0)).cast("decimal(20,0)").alias("value"))
    each = (paid.join(payers, "tx_hash").where("from_wallet != to_wallet")
            .groupBy("from_wallet", "to_wallet", "tx_hash").agg(F.sum("value").cast("decimal(28,0)").alias("value")))
    return each.groupBy("from_wallet", "to_wallet").agg(
        F.count("*").alias("transactions"), F.sum("value").cast("decimal(38,0)").alias("amount"))


def double_spends(inputs: DataFrame) -> DataFrame:
    """Coins that several transactions spend, with the first and last of these.

    Coins with a single spender are dropped by a small aggregation first, so only the
    rest is shuffled with its details.
    """
    coin = ["spent_tx_index", "spent_n"]
    spends = inputs.where("spent_tx_index IS NOT NULL AND spent_n IS NOT NULL")
    contested = spends.groupBy(*coin).agg(F.min("tx_hash").alias("a"), F.max("tx_hash").alias("b")).where("a != b").select(*coin)
    spender = F.struct("received_at", "msg_id", "tx_hash")
    found = spends.join(contested, coin, "left_semi").groupBy(*coin, "tx_hash").agg(F.min(spender).alias("by")).groupBy(*coin).agg(
        F.count("*").alias("transactions"), F.min("by").alias("first"), F.max("by").alias("last"))
    return found.select(*coin, "transactions", F.col("first.tx_hash").alias("first_tx_hash"), F.col("last.tx_hash").alias("last_tx_hash"),
                        F.col("first.received_at").alias("first_received"), F.col("last.received_at").alias("last_received"))


def parent_links(transactions: DataFrame, inputs: DataFrame) -> DataFrame:
    """``node, next``: every transaction and each other one whose coins it spends, by the ids of their first messages."""
    made = transactions.select(F.col("tx_index").alias("spent_tx_index"), F.col("msg_id").alias("next"))
    return inputs.select(F.col("msg_id").alias("node"), "spent_tx_index").distinct().join(made, "spent_tx_index").where(
        "node != next").select("node", "next").distinct()


def packages(transactions: DataFrame, links: DataFrame, needed: DataFrame) -> DataFrame:
    """Fee and size of each transaction together with all that it needs (``root, node``, itself included)."""
    priced = F.expr("fee >= 0 AND size > 0")
    part = transactions.select(F.col("msg_id").alias("node"), *(F.when(priced, F.col(c)).otherwise(0.0).alias(c) for c in ("fee", "size")),
                               F.when(priced, 0).otherwise(1).alias("unpriced"))
    whole = needed.join(part, "node").groupBy(F.col("root").alias("msg_id")).agg(
        (F.count("*") - 1).alias("ancestors"), F.sum("unpriced").alias("unpriced"), F.sum("fee").alias("package_fee"), F.sum("size").alias("package_size"))
    parents = links.groupBy(F.col("node").alias("msg_id")).agg(F.count("*").alias("parents"))
    return transactions.select("tx_hash", "msg_id").join(whole, "msg_id").join(parents, "msg_id", "left").select(
        "tx_hash", F.coalesce("parents", F.lit(0)).alias("parents"), "ancestors", "unpriced", "package_fee", "package_size",
        F.when(F.col("package_size") > 0, F.col("package_fee") / F.col("package_size")).alias("package_rate"))


def competing(inputs: DataFrame) -> DataFrame:
    """``msg_id`` of the transactions that spend a coin which another one spends too."""
    coin = ["spent_tx_index", "spent_n"]
    return inputs.join(double_spends(inputs).select(*coin), coin, "left_semi").select("msg_id").distinct()


def unspent(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame, at_risk: DataFrame) -> DataFrame:
    """The coins that no transaction spends; ``contested`` if theirs is among ``at_risk`` (``msg_id``)."""
    spent = inputs.select(F.col("spent_tx_index").alias("tx_index"), F.col("spent_n").alias("position")).distinct()
    risk = at_risk.select("msg_id", F.lit(True).alias("contested"))
    made = transactions.select("msg_id", "tx_index").join(risk, "msg_id", "left")
    coins = outputs.select("tx_hash", "msg_id", "position", "address", "value").join(made, "msg_id")
    return coins.join(spent, ["tx_index", "position"], "left_anti").select(
        "tx_hash", "position", "address", "value", F.coalesce("contested", F.lit(False)).alias("contested"))
