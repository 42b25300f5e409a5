"""Merkle trees against a plain computation of every node and proof."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from streamlake.llm import merkle

SCHEMA = "doc_id long, source string, text string, root int, part string"


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(nodes, fanout):
    """The root, and each node's siblings level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            run = at - at % fanout
            path.append("".join(nodes[run:at] + nodes[at + 1:run + fanout]))
        nodes = [hashed(nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], paths


def expected(rows, fanout):
    groups = []
    leaves = sorted((r[1] is not None, (r[1] or "").encode(), r[0], hashed(map(value, r[:3]))) for r in rows)
    for _, found in groupby(leaves, lambda r: r[:2]):
        found = list(found)
        groups.append((found, *tree([r[3] for r in found], fanout)))
    root, tops = tree([g[1] for g in groups], fanout)
    return sorted((r[2], r[3], subroot, root, hashed(path + top))
                  for (found, subroot, paths), top in zip(groups, tops) for r, path in zip(found, paths))


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 2), (16, 2)])
def test_every_node_and_proof(spark, fanout, levels):
    sizes = {None: 1, "": 2, "a": 3, "Ä": 17, "b": 30, "z" * 40: 1, "c": 259}
    rows = [(i * 7 % 1009, s, f"text {i}" if i % 5 else None, 1, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += rows[-3:]                                       # repeated rows are leaves too
    found = merkle.build(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "source", "text"],
                         fanout=fanout, block_levels=levels)
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof"),
                       merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                       merkle.fold(F.sha2("leaf", 256), F.col("proof")).alias("other")).collect()
    assert all(r.folded == r.root != r.other for r in got)
    assert sorted(tuple(r)[:5] for r in got) == expected(rows, fanout)


def test_one_leaf_and_none(spark):
    one = [(5, None, "only", 1, "x")]
    got = merkle.build(spark, spark.createDataFrame(one, SCHEMA), ["doc_id", "source", "text"]).first()
    assert got.leaf == got.subroot == got.root == hashed(map(value, one[0][:3])) and got.proof == []
    assert merkle.build(spark, spark.createDataFrame([], SCHEMA), ["doc_id", "source", "text"]).count() == 0
