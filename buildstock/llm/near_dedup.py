"""Near-duplicate documents by bottom-k sketches and exact set comparison.

A document's set holds its distinct word shingles, each as one 64-bit hash;
its sketch holds the ``SKETCH`` smallest hashes. Steps:

1. Documents with the same set form one class; all later steps see classes.
2. Inverted lists of retained values bring together classes that may be
   alike. Each class enters only the lists of its rarest values, as many as
   are needed so that two similar classes meet in at least one list; passages
   shared by many documents then make no long lists unless they are most of
   the document.
3. The sketch of the union of two sets estimates their overlap and drops
   pairs that can't reach the threshold.
4. The full sets of the remaining pairs are intersected.
5. Long lists are groups of many near copies. Comparing all with one leader
   joins most of them, and a bound leaves few pairs for the others (see
   ``_settle_long_lists``); no connection is lost.

Missed pairs: a similar pair is lost only if its two sketches share less than
``_least_shared`` values, which has a probability under ``RISK``.

Null and empty texts have an empty set and are linked with nothing. Rows with
a null ``doc_id`` join the group of equal sets that have an id, else stay
alone with a null ``component_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buildstock.llm.components import components
from buildstock.llm.shingles import mix, slices, windows, words
from buildstock.llm.tables import look_up, store

SKETCH = 32
RISK = 1e-6
# a list up to this length is compared pair by pair
SHORT_LIST = 48
KEY = ["n_shingles", "key_a", "key_b"]


def _least_shared(percent: int) -> int:
    """Largest c so that two sets at the threshold share fewer than c of the
    ``SKETCH`` smallest values of their union with probability under RISK."""
    t, below = percent / 100, 0.0
    for c in range(SKETCH):
        below += math.comb(SKETCH, c) * t**c * (1 - t) ** (SKETCH - c)
        if below > RISK:
            return max(1, c)
    return SKETCH


def _sets(batches: Iterator[pa.RecordBatch], size: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Per row its id, set size, 128-bit set key and either the sketch or the
    whole set as sorted hashes."""
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            hashed, begin = windows(*words(data, offsets), size)
            sets = [np.unique(hashed[a:b].view(np.int64)) for a, b in zip(begin[:-1], begin[1:])]
            flat = np.concatenate(sets)
            ends = np.cumsum([0] + [len(s) for s in sets])
            sums = np.zeros((2, len(flat) + 1), dtype=np.uint64)
            np.cumsum(flat.view(np.uint64), out=sums[0, 1:])
            np.cumsum(mix(flat.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1, 1:])
            keys = (sums[:, ends[1:]] - sums[:, ends[:-1]]).view(np.int64)
            shown = sets if whole else [s[:SKETCH] for s in sets]
            lists = pa.ListArray.from_arrays(
                np.cumsum([0] + [len(s) for s in shown]).astype(np.int32), np.concatenate(shown))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(sets)), pa.array(np.diff(ends)), *map(pa.array, keys), lists],
                ["doc_id", *KEY, "hashes"])


def shingle_sets(docs: DataFrame, size: int, whole: bool) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, hashes) per row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda it: _sets(it, size, whole),
        f"doc_id {kind}, n_shingles long, key_a long, key_b long, hashes array<long>")


def _list_entries(classes: DataFrame, least: int) -> DataFrame:
    """(value, node, n_shingles, length): the lists that each class has to enter.

    Sorted from rare to frequent, two sketches that share ``least`` values
    share one among the first ``size - least + 1`` of each. Values that only
    one class retains come first and need no list."""
    values = classes.select("node", "n_shingles", F.size("hashes").alias("size"), F.explode("hashes").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("classes")).filter("classes > 1")
    ranked = values.join(shared, "value").groupBy("node", "n_shingles", "size").agg(
        F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("found"))
    # a set smaller than the sketch is known in full: the same bound scales with it
    need = F.greatest(F.lit(1), F.floor(F.col("size") * least / SKETCH)).cast("int")
    room = F.col("size") - need + 1 - (F.col("size") - F.size("found"))
    entries = (ranked.filter(room > 0).select("node", "n_shingles", F.explode(F.slice("found", F.lit(1), room)).alias("x"))
               .select("node", "n_shingles", "x.value"))
    lengths = entries.groupBy("value").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    return entries.join(lengths, "value")


def _likely(pairs: DataFrame, classes: DataFrame, least: int) -> DataFrame:
    """Pairs of which the sketch of the union holds enough common values."""
    side = lambda x: classes.select(F.col("node").alias(x), F.col("hashes").alias(f"h_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    union = F.slice(F.array_sort(F.array_union("h_a", "h_b")), 1, SKETCH)
    common = F.size(F.array_intersect(union, F.array_intersect("h_a", "h_b")))
    return both.filter(common >= F.floor(F.least(F.size("h_a"), F.size("h_b")) * least / SKETCH)).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("hashes").alias(f"h_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    counted = both.select("a", "b", F.size(F.array_intersect("h_a", "h_b")).alias("common"),
                          (F.size("h_a") + F.size("h_b")).alias("sizes"))
    return counted.filter(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b")


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of a batch of sets, one class that holds each and how many do:
    what near copies have in common leaves a task once, not once per copy."""
    for batch in batches:
        lists = batch.column("hashes")
        owner = np.repeat(batch.column("node").to_numpy(), np.diff(lists.offsets.to_numpy()))
        found, at, n = np.unique(lists.flatten().to_numpy(), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(owner[at]), pa.array(n)], ["h", "node", "n"])


def _settle_long_lists(members: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Components of ``links`` and of what connects similar classes that share
    a long list: (node, component), and for components that belong together
    (component, whole). A class without a link has its own number as component.

    Long lists hold groups of many near copies of one text. The ``own``
    shingles of a class, found in no other class of these lists, tell how far
    it is from the common text. Each list's class with the fewest is its
    leader; all others are compared with it, which joins most of them. What
    remains are similar classes in different components. Own shingles can't be
    common, so the sizes and own counts of two classes bound their similarity;
    only pairs that the bound allows are compared, found by joining on list and
    set size.
    """
    used = sets.join(members.select("node").distinct(), "node", "left_semi")
    owners = used.select("node", "hashes").mapInArrow(_holders, "h long, node long, n long").groupBy("h").agg(
        F.min("node").alias("node"), F.sum("n").alias("n"))
    own = owners.filter("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    known = used.select("node", F.size("hashes").alias("size")).join(own, "node", "left").fillna(0, ["own"])
    members = store(members.join(known, "node"), "list-members")

    leaders = members.groupBy("value").agg(F.min(F.struct("own", "node"))["node"].alias("b"))
    led = members.select("value", F.col("node").alias("a")).join(leaders, "value").filter("a != b").select("a", "b").distinct()
    links = store(links.union(_similar(led, sets, percent)), "links")

    of = store(components(links), "first-components")
    placed = store(members.join(of, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    # the leader's component needs no comparison within itself: pairs start from the other members
    home = leaders.join(placed.select("value", F.col("node").alias("b"), F.col("component").alias("home")), ["value", "b"])
    others = placed.join(home.select("value", "home"), "value").filter("component != home").drop("home")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    common = F.least(x("size") - x("own"), y("size") - y("own"))
    possible = common * 100 >= F.greatest(x("size") + y("own"), y("size") + x("own")) * percent
    sizes = placed.groupBy("value", "size").agg(F.min("own").alias("own"))
    aimed = others.alias("x").join(sizes.alias("y"), "value").filter(possible).select("x.*", y("size").alias("at"))
    # the sets travel with the rows and are intersected inside the join, which
    # therefore returns links only; a pair is looked at in its first common list
    content = sets.join(placed.groupBy("node").agg(F.sort_array(F.collect_set("value")).alias("lists")), "node")
    first = F.array_min(F.array_intersect(x("lists"), y("lists")))
    shared = F.size(F.array_intersect(x("hashes"), y("hashes")))
    found = aimed.join(content, "node").alias("x").join(
        placed.join(content, "node").alias("y"),
        (x("value") == y("value")) & (x("at") == y("size")) & (x("component") != y("component")) & possible
        & (first == x("value")) & (shared * 100 >= (x("size") + y("size") - shared) * percent))
    bridges = store(found.select(x("component").alias("a"), y("component").alias("b")).distinct(), "bridges")
    return of, store(components(bridges).select(F.col("node").alias("component"), F.col("component").alias("whole")), "bridged")


def near_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles (set size),
    component_id (smallest doc_id reachable over links of at least ``percent``
    per cent Jaccard similarity), kept (doc_id = component_id)."""
    least = _least_shared(percent)
    rows = store(shingle_sets(docs, words_per_shingle, whole=False), "sketches")
    full = rows.filter("n_shingles > 0")
    classes = store(
        full.groupBy(KEY).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("members"), F.first("hashes").alias("hashes"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    entries = store(_list_entries(classes.filter("first_id is not null"), least), "lists")
    short, long = entries.filter(F.col("length") <= SHORT_LIST), entries.filter(F.col("length") > SHORT_LIST).select("value", "node")
    side = lambda x: short.select("value", F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"))
    pairs = side("a").join(side("b"), "value").filter(
        (F.col("a") < F.col("b")) & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
    likely = store(_likely(pairs.select("a", "b").distinct(), classes, least), "likely-pairs")

    # full sets, only of the classes that have something to be compared with
    wanted = likely.select(F.col("a").alias("node")).union(likely.select("b")).union(long.select("node")).distinct()
    wanted = classes.join(wanted, "node").select("node", *KEY, F.col("first_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(wanted.select("doc_id"), "doc_id", "left_semi")
    sets = store(shingle_sets(texts, words_per_shingle, whole=True).join(wanted, ["doc_id", *KEY])
                 .select("node", "hashes").dropDuplicates(["node"]), "sets")

    links = store(_similar(likely, sets, percent), "links")
    of, bridged = _settle_long_lists(long, sets, links, percent)
    placed = classes.select("node", "first_id", "members", *KEY).join(of, "node", "left").withColumn("at", F.coalesce("component", "node"))
    linked = placed.join(bridged.withColumnRenamed("component", "at"), "at", "left").withColumn("component", F.coalesce("whole", "component"))
    smallest = linked.filter("component is not null").groupBy("component").agg(F.min("first_id").alias("smallest"))
    answers = linked.join(smallest, "component", "left").select(
        *KEY, "members", F.coalesce("smallest", "first_id").alias("component_id"))
    grouped = look_up(full.drop("hashes"), store(answers, "components"), KEY, "members").drop("members")
    alone = rows.filter("n_shingles = 0").drop("hashes").withColumn("component_id", F.col("doc_id"))
    return grouped.unionByName(alone).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, all columns kept. Of rows
    that repeat an id that stays, one."""
    kept = near_groups(docs, words_per_shingle, percent).filter("kept").select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select(F.struct("*").alias("row")).withColumn("_id", F.col("row.doc_id"))
    copies = Window.partitionBy("_id").orderBy(F.length("row.text").desc(), F.xxhash64("row.text"))
    named = (rows.join(kept, "_id", "left_semi").withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1"))
    return named.select("row.*").unionByName(docs.filter("doc_id is null"))
