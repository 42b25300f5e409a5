"""Lake tables of the transaction feed, and what they tell about wallets, fees and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake import session
from streamlake.functions.timecols import utc_date
from streamlake.operators import ledger
from streamlake.operators.components import contracted_components
from streamlake.operators.quantiles import exact_quantiles
from streamlake.operators.reach import reach
from streamlake.sources.snapshots import Snapshots, Table
from streamlake.sources.tables import read_table

COIN = ("tx_hash string, msg_id bigint, received_at timestamp, position int, address string, value bigint, "
        "spent_tx_index bigint, spent_n bigint")
TABLES = {
    "transactions": Table("tx_hash string, msg_id bigint, received_at timestamp, tx_index bigint, fee double, size double", time="received_at"),
    "inputs": Table(COIN, time="received_at"),
    "outputs": Table(COIN, time="received_at"),
    "unusable": Table("msg_id bigint, received_at timestamp, reason string, value string", time="received_at"),
}


def load(spark: SparkSession, messages: DataFrame, root: str, work: str) -> Snapshots:
    """Add the transactions that the tables under ``root`` lack, all tables at once.

    Feed messages come in the order of their receipt, so a transaction that is already
    stored keeps its first message, and loading the same messages again adds nothing.
    """
    tables = Snapshots(spark, root, TABLES)
    tables.begin_next()
    ledger.read_messages(messages).write.parquet(f"{work}/messages")
    read = spark.read.parquet(f"{work}/messages")
    known = tables.read("transactions").select("tx_hash")
    ledger.first_messages(read).join(known, "tx_hash", "left_anti").write.parquet(f"{work}/transactions")
    new = spark.read.parquet(f"{work}/transactions")
    unusable = read.where("reason IS NOT NULL").join(tables.read("unusable").select("msg_id"), "msg_id", "left_anti")
    tables.add("transactions", new)
    tables.add("inputs", ledger.expanded(new, "inputs"))
    tables.add("outputs", ledger.expanded(new, "outputs").withColumns({c: F.lit(None).cast("bigint") for c in ("spent_tx_index", "spent_n")}))
    tables.add("unusable", unusable)
    tables.commit()
    return tables


def loaded(spark: SparkSession, data_dir: str, job: str) -> tuple[Snapshots, str]:
    """The tables of the whole landed feed, and a working folder."""
    session.prepare(spark)
    work = session.job_dir(spark, job)
    return load(spark, read_table(spark, data_dir, "tx_fee_messages"), f"{work}/lake", f"{work}/load"), work


def tx_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input and output of every transaction, from its first message."""
    tables, _ = loaded(spark, data_dir, "tx_lake_tables")
    sides = [tables.read(f"{side}s").select("tx_hash", F.lit(side).alias("side"), "position", "address", "value", "spent_tx_index",
                                            "spent_n", utc_date(F.col("received_at")).alias("received_date")) for side in ("input", "output")]
    return sides[0].unionByName(sides[1])


def wallets(spark: SparkSession, tables: Snapshots, work: str) -> DataFrame:
    """``address, wallet``: every funding address and the smallest address of its probable owner."""
    links = ledger.shared_funding(tables.read("inputs"))
    links.write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    groups = contracted_components(spark, links, f"{work}/wallets").withColumnRenamed("vertex", "address")
    return links.select(F.col("dst").alias("address")).distinct().join(groups, "address", "left").select(
        "address", F.coalesce("component", "address").alias("wallet"))


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses grouped into probable wallets, as whoever funds one transaction owns all of its inputs."""
    tables, work = loaded(spark, data_dir, "wallet_clusters")
    found = wallets(spark, tables, work)
    return found.join(found.groupBy("wallet").agg(F.count("*").alias("addresses")), "wallet").select("address", "wallet", "addresses")


def wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who pays whom, how often and how much, without change."""
    tables, work = loaded(spark, data_dir, "wallet_flows")
    wallets(spark, tables, work).write.parquet(f"{work}/owners")
    return ledger.flows(tables.read("inputs"), tables.read("outputs"), spark.read.parquet(f"{work}/owners"))


def tx_double_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins that several transactions try to spend, of which at most one can confirm."""
    return ledger.double_spends(loaded(spark, data_dir, "tx_double_spends")[0].read("inputs"))


PERCENTS = {"p10_rate": 10, "median_rate": 50, "p90_rate": 90}


def fee_rates(transactions: DataFrame) -> DataFrame:
    """Hourly distribution of fee over size, with exact quantiles."""
    rate = F.when((F.col("fee") >= 0) & (F.col("size") > 0), F.col("fee") / F.col("size"))
    priced = transactions.select(F.date_trunc("hour", "received_at").alias("hour_start"), rate.alias("rate"))
    stats = priced.groupBy("hour_start").agg(
        F.count("*").alias("transactions"), F.count("rate").alias("priced"), F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"), F.avg("rate").alias("avg_rate"))
    found = exact_quantiles(priced.where("rate IS NOT NULL"), "hour_start", "rate", list(PERCENTS.values()))
    quantiles = found.groupBy("hour_start").agg(*[F.max(F.when(F.col("percent") == p, F.col("quantile"))).alias(n) for n, p in PERCENTS.items()])
    return stats.join(quantiles, "hour_start", "left").select(
        "hour_start", "transactions", "priced", "min_rate", *PERCENTS, "max_rate", "avg_rate")


def tx_fee_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the network charges per byte, hour by hour."""
    return fee_rates(loaded(spark, data_dir, "tx_fee_rate_hourly")[0].read("transactions"))


def parent_links(spark: SparkSession, tables: Snapshots, work: str) -> DataFrame:
    ledger.parent_links(tables.read("transactions"), tables.read("inputs")).write.parquet(f"{work}/links")
    return spark.read.parquet(f"{work}/links")


def ancestor_packages(spark: SparkSession, tables: Snapshots, work: str) -> DataFrame:
    """What each transaction builds on, and the fee rate of it all together."""
    transactions, links = tables.read("transactions"), parent_links(spark, tables, work)
    itself = transactions.select(F.col("msg_id").alias("root"), F.col("msg_id").alias("node"))
    return ledger.packages(transactions, links, reach(itself, links, f"{work}/needed"))


def spendable_coins(spark: SparkSession, tables: Snapshots, work: str) -> DataFrame:
    """Coins still to be spent; contested if they rest on a transaction that competes for a coin."""
    inputs, links = tables.read("inputs"), parent_links(spark, tables, work)
    competing = ledger.competing(inputs).select(F.lit(0).alias("root"), F.col("msg_id").alias("node"))
    resting = reach(competing, links.select(F.col("next").alias("node"), F.col("node").alias("next")), f"{work}/resting")
    return ledger.unspent(tables.read("transactions"), inputs, tables.read("outputs"), resting.select(F.col("node").alias("msg_id")))


def tx_ancestor_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each unconfirmed transaction must wait for, with the fee rate that a miner gets for the whole chain."""
    tables, work = loaded(spark, data_dir, "tx_ancestor_packages")
    return ancestor_packages(spark, tables, f"{work}/packages")


def tx_spendable_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which received payments can still be spent, and which of them may vanish."""
    tables, work = loaded(spark, data_dir, "tx_spendable_coins")
    return spendable_coins(spark, tables, f"{work}/coins")
