"""Spatial joins as equi-joins on grid cells (partition-based spatial merge).

* ``envelope_pairs``: pairs whose envelopes intersect (optionally within a
  distance). Each envelope is exploded to the cells it covers; a pair is
  kept only in the cell holding the lower-left corner of the two envelopes'
  intersection, so no ``distinct`` shuffle is needed. Cells come in levels, each
  ``LEVEL_STEP`` times wider than the one below. An envelope belongs to the
  lowest level at which it spans few cells, and a pair meets at the higher level
  of the two: one region-wide envelope makes a handful of rows, not millions.
* ``point_pairs``: pairs of points within a radius; cell size = radius, the
  right side is replicated to its 3x3 neighbourhood, each pair is found once.

Cells bound how many rows meet in one join key: a cell holds only as many
footprints as fit in it physically, so no region or source can pile up in
one task. Refinement (exact overlay, distance) runs after the cheap
envelope test, on the surviving pairs only.

Both sides are shuffled by cell. Spark's estimate of their size knows nothing of
the rows added per cell, and would have it collect millions of them for a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENV = ("xmin", "ymin", "xmax", "ymax")
LEVEL_STEP, SPAN = 4, 16


def _level(cell: float, pad: float) -> Column:
    """Lowest level at which the envelope spans at most ``SPAN`` cells each way."""
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")) + 2 * pad
    return F.greatest(F.ceil(F.log(float(LEVEL_STEP), F.greatest(extent, F.lit(cell)) / (SPAN * cell))), F.lit(0)).cast("int")


def _cells(df: DataFrame, cell: float, pad: float, levels: Column) -> DataFrame:
    """One row per cell that the envelope covers at each of ``levels``."""
    df = df.withColumn("_cl", F.explode(levels)).withColumn("_size", cell * F.pow(F.lit(float(LEVEL_STEP)), F.col("_cl")))
    span = lambda low, high: F.sequence(F.floor((F.col(low) - pad) / F.col("_size")), F.floor((F.col(high) + pad) / F.col("_size")))
    return df.withColumn("_cx", F.explode(span("xmin", "xmax"))).withColumn("_cy", F.explode(span("ymin", "ymax")))


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def envelope_pairs(
    left: DataFrame,
    right: DataFrame | None = None,
    cell: float = 50.0,
    within: float = 0.0,
    same: Sequence[str] = (),
    few: bool = False,
) -> DataFrame:
    """Pairs (l_*, r_*) whose envelopes come within ``within`` metres.

    Both inputs need columns id, xmin, ymin, xmax, ymax; every column is
    carried with an ``l_`` / ``r_`` prefix. Without ``right`` it is a self
    join returning each unordered pair once (l_id < r_id). ``same`` lists
    columns that must be equal on both sides (joined as extra keys). ``few``
    tells that ``right`` is small enough to be sent to every executor.
    """
    self_join = right is None
    right = left if self_join else right
    left = left.filter(F.col("xmin").isNotNull()).withColumn("_own", _level(cell, within))
    right = right.filter(F.col("xmin").isNotNull()).withColumn("_own", _level(cell, within))
    # a few numbers: which levels hold envelopes at all
    used = [sorted(r[0] for r in side.select("_own").distinct().collect()) for side in ((left,) if self_join else (left, right))]

    def meet(l_levels: Column, r_levels: Column) -> DataFrame:
        lc = _prefixed(_cells(left, cell, within, l_levels), "l_")
        rc = _prefixed(_cells(right, cell, 0.0, r_levels).drop("_size"), "r_")
        return lc.join(rc if few else rc.hint("merge"), reduce(Column.__and__, (F.col(f"l_{c}") == F.col(f"r_{c}") for c in ("_cl", "_cx", "_cy", *same))))

    def above(levels: list[int], lowest: Column) -> Column:
        return F.filter(F.array(*map(F.lit, levels)), lambda x: x >= lowest)

    # the higher envelope stays at its own level, the other one comes up to it
    own = F.array("_own")
    j = meet(own, above(used[0], F.col("_own")) if used[0] and used[0][-1] else own)
    if used[-1] and used[-1][-1]:
        j = j.unionByName(meet(above(used[-1], F.col("_own") + 1), own))
    lx0, ly0 = F.col("l_xmin") - within, F.col("l_ymin") - within
    lx1, ly1 = F.col("l_xmax") + within, F.col("l_ymax") + within
    hit = (lx0 <= F.col("r_xmax")) & (F.col("r_xmin") <= lx1) & (ly0 <= F.col("r_ymax")) & (F.col("r_ymin") <= ly1)
    owner = (F.col("l__cx") == F.floor(F.greatest(lx0, F.col("r_xmin")) / F.col("l__size"))) & (
        F.col("l__cy") == F.floor(F.greatest(ly0, F.col("r_ymin")) / F.col("l__size"))
    )
    j = j.filter(hit & owner)
    if self_join:
        j = j.filter(F.col("l_id") < F.col("r_id"))
    return j.drop(*(f"{side}_{c}" for side in "lr" for c in ("_own", "_cl", "_size", "_cx", "_cy")))


def envelope_overlap_area(prefix_a: str = "l_", prefix_b: str = "r_") -> Column:
    """Area of the intersection of two envelopes (0 when they only touch)."""
    w = F.least(F.col(f"{prefix_a}xmax"), F.col(f"{prefix_b}xmax")) - F.greatest(F.col(f"{prefix_a}xmin"), F.col(f"{prefix_b}xmin"))
    h = F.least(F.col(f"{prefix_a}ymax"), F.col(f"{prefix_b}ymax")) - F.greatest(F.col(f"{prefix_a}ymin"), F.col(f"{prefix_b}ymin"))
    return F.greatest(w, F.lit(0.0)) * F.greatest(h, F.lit(0.0))


def point_pairs(left: DataFrame, right: DataFrame | None = None, radius: float = 25.0) -> DataFrame:
    """Pairs (l_*, r_*) of points (columns id, x, y) at distance <= radius,
    with ``dist``. A self join returns ordered pairs in both directions,
    never a point with itself."""
    self_join = right is None
    right = left if self_join else right
    lc = _prefixed(
        left.filter(F.col("x").isNotNull()).withColumns({"_cx": F.floor(F.col("x") / radius), "_cy": F.floor(F.col("y") / radius)}),
        "l_",
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    rc = (
        right.filter(F.col("x").isNotNull())
        .withColumn("_o", F.explode(offsets))
        .withColumns(
            {
                "_cx": F.floor(F.col("x") / radius) + F.col("_o.dx"),
                "_cy": F.floor(F.col("y") / radius) + F.col("_o.dy"),
            }
        )
        .drop("_o")
    )
    rc = _prefixed(rc, "r_")
    j = lc.join(rc.hint("merge"), (F.col("l__cx") == F.col("r__cx")) & (F.col("l__cy") == F.col("r__cy")))
    d = F.sqrt((F.col("l_x") - F.col("r_x")) ** 2 + (F.col("l_y") - F.col("r_y")) ** 2)
    j = j.withColumn("dist", d).filter(F.col("dist") <= radius)
    if self_join:
        j = j.filter(F.col("l_id") != F.col("r_id"))
    return j.drop("l__cx", "l__cy", "r__cx", "r__cy")
