"""Spatial order of stored buildings: a space-filling curve over envelope
centres, and what row groups a box filter can skip.

Parquet keeps the smallest and largest value of each column per row group. When
neighbours on the ground are neighbours in the file, these extents are small and
a filter on ``bbox`` reads few groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.functions import geometry

ROWS_PER_GROUP = 1_000
# the projected plane is cut into 2^22 x 2^22 cells of two metres
CELL_METRES, CURVE_BITS = 2.0, 22


def with_envelope(b: DataFrame) -> DataFrame:
    """``bbox`` filled with the geometry's extremes where it or one of its
    fields is NULL; only those rows decode their geometry."""
    fields = b.schema["bbox"].dataType.fieldNames()
    complete = reduce(Column.__and__, (F.col(f"bbox.{f}").isNotNull() for f in fields))
    decoded = b.filter(~F.coalesce(complete, F.lit(False))).withColumn("_m", geometry.measures(F.col("geometry")))
    filled = decoded.withColumn("bbox", F.struct(*(F.col(f"_m.{f}").alias(f) for f in fields))).drop("_m")
    return b.filter(complete).unionByName(filled)


def centre(axis: str) -> Column:
    return (F.col(f"bbox.{axis}min") + F.col(f"bbox.{axis}max")) / 2


def curve_key(x: Column, y: Column) -> Column:
    """Place on the Z-order curve: the bits of both cell numbers in turn."""
    last = (1 << CURVE_BITS) - 1
    cell = lambda c: F.least(F.greatest(F.floor(c / CELL_METRES), F.lit(0)), F.lit(last)).cast("long")
    bit = lambda c, i, to: F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1)), to)
    return reduce(Column.bitwiseOR, (bit(cell(c), i, 2 * i + k) for i in range(CURVE_BITS) for k, c in enumerate((x, y))))


def group_extents(rows: DataFrame, boxes: DataFrame, rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """One row per row group of a stored table: nuts_id, n_rows, n_hits (rows
    whose envelope meets the region's query box; touching counts) and skipped
    (the group's own extent doesn't meet it, so a filter need not read it).

    ``rows`` is read from files written with ``rows_per_group``; ``boxes`` has
    one row per region: nuts_id and the box as x0, y0, x1, y1. Regions stay few
    however many buildings they hold, so the boxes go to the rows: no row is
    shuffled before its group is summed up.
    """
    def meets(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
        return F.coalesce((xmax >= F.col("x0")) & (xmin <= F.col("x1")) & (ymax >= F.col("y0")) & (ymin <= F.col("y1")), F.lit(False))

    sides = [F.col(f"bbox.{f}") for f in ("xmin", "ymin", "xmax", "ymax")]
    placed = rows.select(
        "nuts_id", *sides, F.col("_metadata.file_path").alias("file"), F.floor(F.col("_metadata.row_index") / rows_per_group).alias("group"))
    groups = placed.join(F.broadcast(boxes), "nuts_id").groupBy("nuts_id", "file", "group", "x0", "y0", "x1", "y1").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(meets(*(F.col(f) for f in ("xmin", "ymin", "xmax", "ymax")))).alias("n_hits"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
    extent = meets(*(F.col(f) for f in ("xmin", "ymin", "xmax", "ymax")))
    return groups.select("nuts_id", "n_rows", "n_hits", (~extent).alias("skipped"))
