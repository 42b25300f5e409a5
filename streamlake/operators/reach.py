"""Everything that chains of links lead to, in rounds that double the chains' length."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reach(start: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """``root, node`` for every node that is in ``start`` or that links lead to from there, each pair once.

    ``start`` holds ``root, node`` and ``links`` holds ``node, next``; cycles are allowed. After
    ``k`` rounds all chains of fewer than ``2**k`` links are followed: each round appends jumps of
    exactly that many links and then joins the jumps with themselves. So a chain of a million
    links takes about twenty rounds. A round that finds nothing new is the last, as a longer
    shortest chain would have passed through a node that is new in this round.
    """
    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work_dir}/{name}")
        return frame.sparkSession.read.parquet(f"{work_dir}/{name}")

    found = saved(start.select("root", "node").distinct(), "found-0")
    jumps = saved(links.where("node != next").select("node", "next").distinct(), "jumps-0")
    known = found.count()
    for turn in count(1):
        further = found.join(jumps, "node").select("root", F.col("next").alias("node"))
        found = saved(found.unionByName(further).distinct(), f"found-{turn}")
        before, known = known, found.count()
        if known == before:
            return found
        second = jumps.select(F.col("node").alias("next"), F.col("next").alias("last"))
        jumps = saved(jumps.join(second, "next").where("node != last").select("node", F.col("last").alias("next")).distinct(), f"jumps-{turn}")
