"""Export profiles of the building table.

A profile is a function DataFrame -> DataFrame giving the rows of one
download format; every profile starts from the stored columns. The
GeoPackage and Shapefile binary encoders themselves are outside this
library: profiles are written as Parquet, one file set per NUTS2 region.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.operators import attrs
from buildstock.sources import nan_to_null

DOUBLE_COLUMNS = (
    "height", "floors", "type_confidence", "subtype_confidence",
    "height_confidence_lower", "height_confidence_upper", "floors_confidence_lower", "floors_confidence_upper",
)
INT_COLUMNS = ("construction_year", "construction_year_confidence_lower", "construction_year_confidence_upper")
LIST_COLUMNS = ("type_source_ids", "subtype_source_ids", "height_source_ids", "floors_source_ids", "construction_year_source_ids")
COLUMNS = (
    "id", "region_id", "city_id", "type", "subtype", "height", "floors", "construction_year", "type_confidence",
    "subtype_confidence", "height_confidence_lower", "height_confidence_upper", "floors_confidence_lower",
    "floors_confidence_upper", "construction_year_confidence_lower", "construction_year_confidence_upper",
    "geometry_source", "type_source", "subtype_source", "height_source", "floors_source", "construction_year_source",
    "geometry_source_id", "type_source_ids", "subtype_source_ids", "height_source_ids", "floors_source_ids",
    "construction_year_source_ids", "subtype_raw", "geometry", "nuts_id",
)

# Shapefile field names are limited to ten characters.
SHP_RENAMES = {
    "construction_year": "const_yr",
    "type_confidence": "t_conf",
    "subtype_confidence": "s_conf",
    "height_confidence_lower": "h_conf_lo",
    "height_confidence_upper": "h_conf_hi",
    "floors_confidence_lower": "f_conf_lo",
    "floors_confidence_upper": "f_conf_hi",
    "construction_year_confidence_lower": "c_conf_lo",
    "construction_year_confidence_upper": "c_conf_hi",
    "geometry_source": "geom_src",
    "type_source": "t_src",
    "subtype_source": "s_src",
    "height_source": "h_src",
    "floors_source": "f_src",
    "construction_year_source": "c_src",
    "geometry_source_id": "geom_sid",
    "type_source_ids": "t_sids",
    "subtype_source_ids": "s_sids",
    "height_source_ids": "h_sids",
    "floors_source_ids": "f_sids",
    "construction_year_source_ids": "c_sids",
    "subtype_raw": "s_raw",
}


def gpkg_profile(b: DataFrame) -> DataFrame:
    """Typed numbers (NaN -> NULL), integers as int, provenance lists as
    compact JSON text (NULL stays NULL), everything else as stored."""
    cols = []
    for c in COLUMNS:
        if c in DOUBLE_COLUMNS:
            cols.append(nan_to_null(F.col(c).cast("double")).alias(c))
        elif c in INT_COLUMNS:
            cols.append(F.col(c).cast("int").alias(c))
        elif c in LIST_COLUMNS:
            cols.append(F.when(F.col(c).isNotNull(), F.to_json(F.col(c))).alias(c))
        else:
            cols.append(F.col(c))
    return b.select(*cols)


def shp_profile(b: DataFrame) -> DataFrame:
    """As the GeoPackage profile, but integers as doubles and field names cut
    to ten characters."""
    g = gpkg_profile(b)
    g = g.withColumns({c: F.col(c).cast("double") for c in INT_COLUMNS})
    return g.withColumnsRenamed(SHP_RENAMES)


PROFILES: dict[str, Callable[[DataFrame], DataFrame]] = {"gpkg": gpkg_profile, "shp": shp_profile}


def register_profile(name: str, fn: Callable[[DataFrame], DataFrame]) -> None:
    """Add an export format: ``fn`` maps stored rows to that format's rows."""
    PROFILES[name] = fn


def write_by_region(
    rows: DataFrame, out: str, replace: bool = False, order: list[Column] | None = None, rows_per_group: int | None = None
) -> None:
    """One file set per nuts_id under ``out/nuts_id=<code>/``, rows sorted by
    source type, region_id and city_id (those that the format has), so
    row-group statistics prune filters on them. Range partitioning lets a
    large region spread over several tasks and files. With ``replace`` the
    regions written replace their earlier copies (and only those); otherwise
    regions are added and nothing existing is removed. ``order`` sorts regions
    by other keys, and ``rows_per_group`` sets the size of row groups."""
    layout = {"geometry_source": attrs.source_type(F.col("geometry_source")), "region_id": F.col("region_id"), "city_id": F.col("city_id")}
    keys = [F.col("nuts_id"), *(order or [key for name, key in layout.items() if name in rows.columns]), F.col("id")]
    writer = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy("nuts_id")
    if rows_per_group:
        writer = writer.option("parquet.block.row.count.limit", rows_per_group)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(out)
