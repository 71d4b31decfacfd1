"""Merkle manifest of a dataset: one digest for all rows, short proofs for each.

The rows of a source are the leaves of its tree, ordered by id. Every
``FANOUT`` consecutive nodes have the SHA-256 of their digests (as hexadecimal
text) as parent; the last ones of a level may be fewer. The roots of all
sources, ordered by name, form one more tree, whose root stands for the dataset.

Trees are stored in blocks: aligned subtrees of a fixed height, whose roots
are the leaves of the next layer of blocks. Inside a block the nodes lie in van
Emde Boas order: the tree is split at half its height, the upper part comes
first, then the lower subtrees one after the other, each laid out the same way.
``addresses`` finds any node in it by arithmetic alone. A hot source only has
more blocks; no task ever sees more than one block of nodes at a time.

Null values have a digest of their own. Rows without a source form one tree,
which comes first. Rows without an id come first in their tree, and rows that
repeat an id stand side by side, ordered by digest. Rows of any length have one
leaf. An empty table has no root and gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildstock.llm.tables import store

FANOUT, HEIGHT = 3, 6
PATH = "array<struct<before:string,after:string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over the values' texts, each after its length in bytes; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def node_digest(children: str) -> str:
    """Digest of the joined hexadecimal digests of a node's children."""
    return hashlib.sha256(children.encode()).hexdigest()


def _nodes(levels: int) -> int:
    """Nodes of a full tree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (0: root) of a full tree."""
    at = np.zeros(len(index), dtype=np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        below = FANOUT ** (depth - upper)
        at += _nodes(upper) + index // below * _nodes(levels - upper)
        index, depth, levels = index % below, depth - upper, levels - upper
    return at


def _height(total: int, most: int) -> int:
    """Levels above the leaves in a block of a layer with ``total`` nodes."""
    height = 0
    while height < most and FANOUT**height < total:
        height += 1
    return height


def build_block(leaves: list[bytes], height: int) -> np.ndarray:
    """Digests of a subtree over ``leaves``, one row per address."""
    nodes = np.zeros((_nodes(height + 1), 32), dtype=np.uint8)
    row = [x.hex() for x in leaves]
    for depth in range(height, -1, -1):
        nodes[addresses(height + 1, depth, np.arange(len(row)))] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        row = [node_digest("".join(row[k : k + FANOUT])) for k in range(0, len(row), FANOUT)]
    return nodes


def block_paths(nodes: np.ndarray, height: int, leaves: int) -> list[list[tuple[str, str]]]:
    """Per leaf and level, from below: the digests before and after the node in its run."""
    paths, count = [[] for _ in range(leaves)], leaves
    for depth in range(height, 0, -1):
        level = [x.tobytes().hex() for x in nodes[addresses(height + 1, depth, np.arange(count))]]
        runs = [k - k % FANOUT for k in range(count)]
        beside = [("".join(level[start:k]), "".join(level[k + 1 : start + FANOUT])) for k, start in enumerate(runs)]
        below = FANOUT ** (height - depth)
        for leaf, path in enumerate(paths):
            path.append(beside[leaf // below])
        count = -(-count // FANOUT)
    return paths


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and what stands beside its way up."""
    for before, after in path:
        digest = node_digest(before + digest + after)
    return digest


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` in the order of their ``tree`` and the
    tree's ``total``. Ranks come from row numbers within sorted partitions and
    one count per partition and tree, so a large tree spreads over many tasks."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = store(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_task", F.shiftright("_at", 33))
    counts = placed.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    counts = counts.select("tree", "_task", "_first", F.sum("_n").over(tree).alias("total"),
                           (F.sum("_n").over(tree.orderBy("_task")) - F.col("_n")).alias("_before"))
    return placed.join(counts, ["tree", "_task"]).withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before")).drop(
        "_at", "_task", "_first", "_before")


def _built(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            digests, height = row.column("items")[0].values.field("digest").to_pylist(), _height(row.column("total")[0].as_py(), most)
            nodes = build_block(digests, height)
            yield pa.RecordBatch.from_arrays(
                [*row.columns, pa.array([nodes.tobytes()]), pa.array([nodes[0].tobytes()])], [*row.schema.names, "nodes", "root"])


def _layers(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Blocks over ``leaves`` (tree, rank, total, digest, name), then blocks
    over their roots, up to one block per tree."""
    layers, width = [], FANOUT**most
    while not layers or not leaves.isEmpty():
        blocks = leaves.groupBy("tree", "total", F.floor(F.col("rank") / width).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "name", "digest"))).alias("items"))
        layers.append(store(blocks.mapInArrow(lambda it: _built(it, most), f"{blocks._jdf.schema().toDDL()}, nodes binary, root binary"), "merkle-blocks"))
        leaves = layers[-1].filter(F.col("total") > width).select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("total") / width).alias("total"),
            F.col("root").alias("digest"), F.col("tree").alias("name"))
    return layers


def _tops(layers: list[DataFrame], most: int) -> DataFrame:
    """(tree, digest): the root of every tree."""
    own = [blocks.filter(F.col("total") <= FANOUT**most).select("tree", F.col("root").alias("digest")) for blocks in layers]
    return reduce(DataFrame.unionByName, own)


def _opened(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            items, above = row["items"].values, [(p["before"], p["after"]) for p in row["path"].as_py()]
            nodes = np.frombuffer(row["nodes"].as_py(), np.uint8).reshape(-1, 32)
            own = block_paths(nodes, _height(row["total"].as_py(), most), len(items))
            yield pa.RecordBatch.from_arrays(
                [items.field("name"), items.field("rank"), items.field("digest"), pa.array([row["top"].as_py()] * len(items), pa.binary()),
                 pa.array([[{"before": b, "after": a} for b, a in p + above] for p in own], _PATH)],
                ["name", "rank", "digest", "top", "path"])


def _proved(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Each leaf's proof and what follows from its digest now, instead of its path."""
    for batch in _opened(batches, most):
        names = batch.column("name")
        leaves = [x.hex() for x in batch.column("digest").to_pylist()]
        shown = [x.hex() if x else leaf for x, leaf in zip(names.field("shown").to_pylist(), leaves)]
        paths = [[(p["before"], p["after"]) for p in path] for path in batch.column("path").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [names.field("doc_id"), pa.array(leaves), pa.array([x.hex() for x in batch.column("top").to_pylist()]),
             pa.array([node_digest("".join(b + a for b, a in p)) for p in paths]), pa.array([fold(x, p) for x, p in zip(shown, paths)])],
            ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def _below(layers: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The lowest blocks with the ``path`` from their roots to the very top.
    ``above`` holds (tree, top, path): what follows the root of each tree."""
    ways, whole = None, F.col("total") <= FANOUT**most
    for blocks in reversed(layers):
        found = blocks.filter(whole).join(above, "tree")
        if ways is not None:
            found = found.unionByName(blocks.filter(~whole).join(ways, ["tree", "block"]).select(found.columns))
        found = found.select("total", "items", "nodes", "top", "path")
        if blocks is not layers[0]:
            ways = _open(found, most).select(F.col("name").alias("tree"), F.col("rank").alias("block"), "top", "path")
    return found


def _open(blocks: DataFrame, most: int) -> DataFrame:
    return blocks.mapInArrow(lambda it: _opened(it, most), f"name string, rank long, digest binary, top binary, path {PATH}")


def check_rows(rows: DataFrame, most: int = HEIGHT) -> DataFrame:
    """Manifest of ``rows`` and a check of each row against it.

    ``rows`` holds doc_id, source, ``leaf`` (the row's digest when the manifest
    was made) and ``shown`` (its digest now; null if unchanged). Returns doc_id,
    leaf, subroot (of its source), root, proof_sha256 (digest of everything that
    stands beside the way to the root), folded_root (what follows from ``shown``
    and that proof) and verified (whether that is the root). ``most`` is the
    height of a block.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.unhex("leaf").alias("digest"), F.struct("doc_id", F.unhex("shown").alias("shown")).alias("name"))
    # stored first: finding the bounds of the sorted partitions reads the rows once more
    sources = _layers(_ranked(store(leaves, "leaf-digests"), ["name.doc_id", "digest"]), most)
    dataset = _layers(_ranked(_tops(sources, most).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), most)
    root = _tops(dataset, most).select("tree", F.lower(F.hex("digest")).alias("root"))
    start = root.select("tree", F.lit(b"").alias("top"), F.array().cast(PATH).alias("path"))
    subroots = _open(_below(dataset, start, most), most).select(F.col("name").alias("tree"), F.col("digest").alias("top"), "path")
    kind = rows.schema["doc_id"].dataType.simpleString()
    proved = _below(sources, subroots, most).mapInArrow(
        lambda it: _proved(it, most), f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    # a single row: the digest of the dataset
    return proved.crossJoin(F.broadcast(root.select("root"))).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
