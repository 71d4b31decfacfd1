"""Aggregate statistics over the building table.

All aggregations are plain ``groupBy().agg()`` so Spark combines partial
aggregates map-side before the shuffle; a hot region or source only adds
rows to the partial step, never to one reducer's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buildstock.operators import attrs
from buildstock.sources.schemas import ATTRIBUTES

LEVELS = ("country", "nuts1", "nuts2", "nuts3", "city")


def admin_levels(df: DataFrame) -> DataFrame:
    """country / nuts1 / nuts2 / nuts3 / city codes from region_id, city_id."""
    return df.withColumns(
        {
            "country": F.substring("region_id", 1, 2),
            "nuts1": F.substring("region_id", 1, 3),
            "nuts2": F.substring("region_id", 1, 4),
            "nuts3": F.col("region_id"),
            "city": F.col("city_id"),
        }
    )


def rollup(df: DataFrame, value_cols: Sequence[str], aggs: Sequence) -> DataFrame:
    """Aggregate at every administrative level plus an 'all' row.

    Each row is expanded to one (level, code) pair per level and aggregated
    with partial aggregation, the same plan shape as GROUPING SETS. Rows
    with a NULL city count at every level except 'city'.
    """
    d = admin_levels(df)
    pairs = [F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("code"))] + [
        F.struct(F.lit(lv).alias("level"), F.col(lv).alias("code")) for lv in LEVELS
    ]
    exploded = d.select(*value_cols, F.explode(F.array(*pairs)).alias("_g")).filter(
        (F.col("_g.level") == "all") | F.col("_g.code").isNotNull()
    )
    return exploded.groupBy(F.col("_g.level").alias("level"), F.col("_g.code").alias("code")).agg(*aggs)


def coverage(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Share (percent of all buildings) of ground-truth, merged and estimated
    values per attribute, and their sum; NULL when there are no buildings."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for a in attributes:
        o = attrs.origin(a)
        for cls in ("ground_truth", "merged", "estimated"):
            aggs.append(F.count_if(o == cls).alias(f"{a}__{cls}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("attribute"),
            *[F.try_divide(F.col(f"{a}__{cls}") * 100.0, F.col("_n")).alias(name) for cls, name in (("ground_truth", "gt_pct"), ("merged", "merged_pct"), ("estimated", "estimated_pct"))],
        )
        for a in attributes
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn(
        "total_pct", F.col("gt_pct") + F.col("merged_pct") + F.col("estimated_pct")
    )


def source_shares(df: DataFrame) -> DataFrame:
    """Buildings per footprint source with its share of its source type and
    of all buildings. The window runs over the aggregated (tiny) table."""
    per = df.groupBy("geometry_source").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("source_type", attrs.source_type(F.col("geometry_source")))
    by_type = Window.partitionBy("source_type")
    everything = Window.partitionBy()
    return per.select(
        "geometry_source",
        "source_type",
        "n",
        (F.col("n") * 100.0 / F.sum("n").over(by_type)).alias("pct_of_type"),
        (F.col("n") * 100.0 / F.sum("n").over(everything)).alias("pct_of_all"),
    )


# Right-closed bins (0 falls in the first) for the statistics tables.
HEIGHT_BINS = (("0_5", 5.0), ("5_10", 10.0), ("10_20", 20.0), ("20_plus", None))
FLOOR_BINS = (("0_3", 3.0), ("4_6", 6.0), ("7_plus", None))
YEAR_BINS = (("to_1900", 1900), ("1901_1970", 1970), ("1971_2000", 2000), ("after_2000", None))
AREA_BINS = (("0_25", 25.0), ("25_100", 100.0), ("100_500", 500.0), ("500_plus", None))
SOURCE_TYPES = ("gov", "osm", "msft")


def _bin_counts(v, bins, prefix: str) -> list:
    out, lower = [], None
    for label, upper in bins:
        cond = v.isNotNull()
        if lower is not None:
            cond = cond & (v > lower)
        if upper is not None:
            cond = cond & (v <= upper)
        out.append(F.count_if(cond).alias(f"{prefix}_{label}"))
        lower = upper
    return out


def building_statistics(b: DataFrame, key: str) -> DataFrame:
    """Statistics per value of ``key`` (a city or region code) from rows with
    an ``area`` column: counts by footprint source type, provenance classes
    per attribute, type and subtype counts and areas, value bins, footprint
    and floor area totals. One partial aggregation over the table."""
    st = attrs.source_type(F.col("geometry_source"))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(st == s).alias(f"n_{s}") for s in SOURCE_TYPES]
    for a in ATTRIBUTES:
        o = attrs.origin(a)
        aggs += [F.count_if(o == cls).alias(f"n_{a}_{cls}") for cls in ("ground_truth", "merged", "estimated")]
    for t, name in (("residential", "residential"), ("non-residential", "non_residential")):
        aggs += [F.count_if(F.col("type") == t).alias(f"n_{name}"), F.sum(F.when(F.col("type") == t, F.col("area"))).alias(f"area_{name}")]
    for s in attrs.SUBTYPES:
        name = s.replace("-", "_")
        aggs += [F.count_if(F.col("subtype") == s).alias(f"n_{name}"), F.sum(F.when(F.col("subtype") == s, F.col("area"))).alias(f"area_{name}")]
    aggs += _bin_counts(F.col("height"), HEIGHT_BINS, "n_height")
    aggs += _bin_counts(F.col("floors"), FLOOR_BINS, "n_floors")
    aggs += _bin_counts(F.col("construction_year"), YEAR_BINS, "n_year")
    aggs += _bin_counts(F.col("area"), AREA_BINS, "n_area")
    aggs += [F.sum("area").alias("footprint_area"), F.sum(F.col("area") * F.col("floors")).alias("floor_area")]
    aggs += [F.sum(F.when(st == s, F.col("area"))).alias(f"area_{s}") for s in SOURCE_TYPES]
    return b.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def coarser_statistics(per_region: DataFrame) -> DataFrame:
    """``building_statistics`` per NUTS3 code (region_id) added up to the codes
    above: one row per level (0 country to 3 NUTS3) and area_id. All statistics
    are counts and sums, so the building table is read once for all levels."""
    codes = F.array(*[F.struct(F.lit(level).alias("level"), F.substring("region_id", 1, 2 + level).alias("area_id")) for level in range(4)])
    sums = [F.sum(c).alias(c) for c in per_region.columns if c != "region_id"]
    return per_region.select("*", F.inline(codes)).groupBy("level", "area_id").agg(*sums)
