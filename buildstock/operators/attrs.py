"""Attribute rules: provenance classes, fusion, cleaning, harmonisation,
legend classes and region-code repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.sources import nan_to_null
from buildstock.sources.schemas import ATTRIBUTES

# The nine harmonised subtypes; the first four are residential.
RESIDENTIAL_SUBTYPES = ("detached", "semi-detached", "terraced", "apartment")
NON_RESIDENTIAL_SUBTYPES = ("industrial", "commercial", "public", "agricultural", "others")
SUBTYPES = RESIDENTIAL_SUBTYPES + NON_RESIDENTIAL_SUBTYPES

# Map legend breaks for height (m) and construction year.
HEIGHT_BREAKS = (0, 5, 10, 15, 20, 25, 50, 1000)
YEAR_BREAKS = (0, 1900, 1945, 1970, 1990, 2010, 2030)

# Outdated NUTS3 codes and their current replacements.
REGION_CODE_FIXES = {"DEB33": "DEB3H", "UKD73": "UKD47"}

MAX_HEIGHT = 350.0
MAX_FLOORS = 100.0
MIN_FLOOR_HEIGHT = 1.5
YEAR_RANGE = (0, 2029)


def origin(attribute: str) -> Column:
    """ground_truth / merged / estimated / missing for one attribute."""
    src = F.col(f"{attribute}_source")
    return (
        F.when(src.isNull(), "missing")
        .when(src == "estimated", "estimated")
        .when(src == F.col("geometry_source"), "ground_truth")
        .otherwise("merged")
    )


def is_inferred(attribute: str, null_as: bool | None = None) -> Column:
    """Attribute source differs from the footprint source. SQL reading: NULL
    when either is NULL; pass ``null_as`` for the dataframe reading, where a
    missing source compares as different (True)."""
    flag = F.col(f"{attribute}_source") != F.col("geometry_source")
    return flag if null_as is None else F.coalesce(flag, F.lit(null_as))


# Short labels of the binary type for map display.
TYPE_LABELS = {"residential": "RE", "non-residential": "NR"}
TRUTHY = ("1", "true", "yes", "on")


def type_label(t: Column) -> Column:
    expr = F.lit("other")
    for k, v in TYPE_LABELS.items():
        expr = F.when(t == k, F.lit(v)).otherwise(expr)
    return expr


def display_round(v: Column) -> Column:
    """Values shown on the map: two decimals."""
    return F.round(v, 2)


def truthy(text: Column, default: bool = False) -> Column:
    """'1', 'true', 'yes', 'on' (any case, trimmed) -> True; NULL -> default."""
    return F.when(text.isNull(), F.lit(default)).otherwise(F.lower(F.trim(text)).isin(list(TRUTHY)))


def unpivot_attributes(df: DataFrame, value_cols: dict[str, callable], attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per (building, attribute) with the given per-attribute columns."""
    structs = [
        F.struct(F.lit(a).alias("attribute"), *[fn(a).alias(name) for name, fn in value_cols.items()]) for a in attributes
    ]
    return df.select("id", F.inline(F.array(*structs)))


def source_type(c: Column) -> Column:
    """'gov' from 'gov-<name>', else the source itself."""
    return F.split_part(c, F.lit("-"), F.lit(1))


def type_of_subtype(subtype: Column) -> Column:
    return F.when(subtype.isin(list(RESIDENTIAL_SUBTYPES)), "residential").when(
        subtype.isin(list(NON_RESIDENTIAL_SUBTYPES)), "non-residential"
    )


def clean_outliers(height: Column, floors: Column) -> tuple[Column, Column]:
    """Heights > 350 m and floors > 100 become NULL; then both become NULL
    when height / floors < 1.5 m."""
    h = F.when(~(nan_to_null(height) > MAX_HEIGHT), nan_to_null(height))
    f = F.when(~(nan_to_null(floors) > MAX_FLOORS), nan_to_null(floors))
    low = h.isNotNull() & f.isNotNull() & (f > 0) & (h / f < MIN_FLOOR_HEIGHT)
    return F.when(~low, h), F.when(~low, f)


def clip_year(year: Column) -> Column:
    """Year clipped to 0..2029; NULL stays NULL (least/greatest skip NULLs)."""
    return F.when(year.isNotNull(), F.least(F.greatest(year, F.lit(YEAR_RANGE[0])), F.lit(YEAR_RANGE[1])))


def legend_class(value: Column, breaks: Sequence[float]) -> Column:
    """0-based index i of [b_i, b_i+1) holding the value; below the first
    break -> 0, at or above the last -> last interval."""
    v = nan_to_null(value.cast("double"))
    expr = F.lit(len(breaks) - 2)
    for i in range(len(breaks) - 2, 0, -1):
        expr = F.when(v < breaks[i], F.lit(i - 1)).otherwise(expr)
    return F.when(v.isNotNull(), expr).cast("int")


def repair_region_code(c: Column) -> Column:
    expr = c
    for old, new in REGION_CODE_FIXES.items():
        expr = F.when(c == old, F.lit(new)).otherwise(expr)
    return expr


def mapping_lookup(type_mapping: DataFrame) -> DataFrame:
    """(source, raw_type) -> subtype, is_building, one row per key.

    Raw tags are trimmed; repeated rows count once; when one key maps to
    several subtypes the alphabetically first non-NULL row wins and gives
    the building flag.
    """
    m = type_mapping.select("source", F.trim("raw_type").alias("raw_type"), "subtype", "is_building")
    best = F.min(F.struct(F.col("subtype").isNull().alias("k0"), F.col("subtype").alias("k1"), "is_building"))
    return m.groupBy("source", "raw_type").agg(best.alias("_w")).select(
        "source", "raw_type", F.col("_w.k1").alias("subtype"), F.coalesce(F.col("_w.is_building"), F.lit(True)).alias("is_building")
    )


def harmonize(df: DataFrame, type_mapping: DataFrame, raw_col: str, source_cols: Sequence[str]) -> DataFrame:
    """Attach subtype_h / type_h / is_building from the mapping.

    The mapping key is (source, trimmed raw tag). ``source_cols`` are tried
    in order: the first source whose key exists in the mapping decides.
    Unmatched rows get 'unclassified' and count as buildings. The mapping is
    a small fixed table, broadcast behind a row-count check.
    """
    lookup = mapping_lookup(type_mapping)
    out = df.withColumn("_raw", F.trim(F.col(raw_col)))
    for i, src in enumerate(source_cols):
        out = _join_mapping(out, lookup, src, i)
    hit = [F.col(f"_hit{i}") for i in range(len(source_cols))]
    sub = F.lit(None).cast("string")
    is_b = F.lit(True)
    for i in reversed(range(len(source_cols))):
        sub = F.when(hit[i], F.col(f"_sub{i}")).otherwise(sub)
        is_b = F.when(hit[i], F.col(f"_b{i}")).otherwise(is_b)
    sub = F.coalesce(sub, F.lit("unclassified"))
    drop = ["_raw"] + [f"_{k}{i}" for i in range(len(source_cols)) for k in ("s", "sub", "b", "hit")]
    return (
        out.withColumn("subtype_h", sub)
        .withColumn("type_h", type_of_subtype(sub))
        .withColumn("is_building", is_b)
        .drop(*drop)
    )


def _join_mapping(df: DataFrame, lookup: DataFrame, source_col: str, i: int) -> DataFrame:
    right = lookup.select(
        F.col("source").alias(f"_s{i}"),
        F.col("raw_type").alias(f"_r{i}"),
        F.col("subtype").alias(f"_sub{i}"),
        F.col("is_building").alias(f"_b{i}"),
        F.lit(True).alias(f"_hit{i}"),
    )
    cond = (F.col(source_col) == F.col(f"_s{i}")) & (F.col("_raw") == F.col(f"_r{i}"))
    return df.join(right, cond, "left").drop(f"_r{i}").withColumn(f"_hit{i}", F.coalesce(F.col(f"_hit{i}"), F.lit(False)))
