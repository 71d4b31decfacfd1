"""Manifest digests and proofs against a plain loop over lists."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from buildstock.llm import merkle_manifest as merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and per leaf everything beside its way up, joined."""
    beside, place = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[k : k + 3] for k in range(0, len(leaves), 3)]
        for leaf, k in enumerate(place):
            beside[leaf] += "".join(x for i, x in enumerate(runs[k // 3]) if i != k % 3)
        leaves, place = [digest("".join(r)) for r in runs], [k // 3 for k in place]
    return leaves[0], beside


def row_text(row) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5, 7])
def test_every_node_has_its_own_address(levels):
    found = np.concatenate([merkle.addresses(levels, d, np.arange(3**d)) for d in range(levels)])
    assert sorted(found.tolist()) == list(range(len(found)))
    if levels == 4:
        # the upper half first, then each lower subtree in one piece
        assert merkle.addresses(4, 1, np.arange(3)).tolist() == [1, 2, 3]
        assert merkle.addresses(4, 2, np.arange(9)).tolist() == list(range(4, 40, 4))


@pytest.mark.parametrize("height", [2, 6])
def test_manifest_equals_plain_trees(spark, height):
    sizes = {None: 1, "": 2, "a": 3, "b": 10, "é": 28, "hot": 800} | {f"s{k}": 1 for k in range(12)}
    rows = [(1000 * s + k, source, None if k == 5 else f"té\n{k}" if k % 2 else "") for s, (source, n) in enumerate(sizes.items()) for k in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    shown = merkle.row_digest([F.col("doc_id"), F.col("source"), F.translate("text", "\n", "")])
    found = {r.doc_id: r for r in merkle.check_rows(table.select(
        "doc_id", "source", merkle.row_digest([F.col(c) for c in COLUMNS]).alias("leaf"), F.when(F.col("doc_id") % 4 == 1, shown).alias("shown")), height).collect()}
    assert len(found) == len(rows)

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([digest(row_text(r)) for r in sorted(x for x in rows if x[1] == s)]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    for s in sources:
        for row, beside in zip(sorted(x for x in rows if x[1] == s), trees[s][1]):
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root) == (digest(row_text(row)), trees[s][0], root)
            assert r.proof_sha256 == digest(beside + above[sources.index(s)])
            changed = row[0] % 4 == 1 and "\n" in (row[2] or "")
            assert r.verified == (not changed) == (r.folded_root == root)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, None, "x"), (1, None, "x"), (1, None, "x")], "doc_id long, source string, text string")
    digests = rows.select("doc_id", "source", merkle.row_digest([F.col("text")]).alias("leaf"), F.lit(None).cast("string").alias("shown"))
    assert [r.verified for r in merkle.check_rows(digests).collect()] == [True] * 3
    assert merkle.check_rows(digests.filter("false")).collect() == []
