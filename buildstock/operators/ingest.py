"""Ingest of region files: validation with quarantine, partitioned writes,
incremental upload planning and two-phase publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.functions import geometry
from buildstock.operators import attrs, export
from buildstock.sources import normalise_nan

TYPES = ("residential", "non-residential")


def rejection_reason(valid_geometry: Column) -> Column:
    """First failed rule of a row, NULL when the row is valid."""
    return (
        F.when(F.col("id").isNull(), "id missing")
        .when(F.col("nuts_id").isNull(), "nuts_id missing")
        .when(~F.coalesce(F.col("type").isin(list(TYPES)), F.lit(False)), "type not residential/non-residential")
        .when(~F.coalesce(F.col("subtype").isin(list(attrs.SUBTYPES)), F.lit(False)), "unknown subtype")
        .when(~F.coalesce(valid_geometry, F.lit(False)), "geometry not a WKB polygon")
        .when(~F.coalesce(F.col("region_id").startswith(F.col("nuts_id")), F.lit(False)), "region_id outside nuts_id")
    )


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with NaN as NULL, quarantined rows with ``reason``).

    Every copy of a repeated id is quarantined. Repeats are counted on the id
    column alone, and rows without an id take no part in the join.
    """
    d = normalise_nan(raw)
    named = d.filter(F.col("id").isNotNull())
    repeated = named.groupBy("id").count().filter("count > 1").select("id", F.lit(True).alias("_repeated"))
    d = named.join(repeated, "id", "left").unionByName(d.filter(F.col("id").isNull()), allowMissingColumns=True)
    reason = F.coalesce(rejection_reason(geometry.measures(F.col("geometry")).valid), F.when(F.col("_repeated"), "repeated id"))
    d = d.select(*raw.columns, reason.alias("reason"))
    return d.filter(F.col("reason").isNull()).drop("reason"), d.filter(F.col("reason").isNotNull())


def present_regions(objects: DataFrame, version: str, fmt: str) -> DataFrame:
    """Regions (nuts_id) with at least one object under
    ``{version}/buildings/{fmt}/`` carrying the token ``nuts_id=<code>``."""
    under = objects.filter(F.col("key").startswith(f"{version}/buildings/{fmt}/"))
    tokens = under.select(F.explode(F.split("key", "/")).alias("t")).filter(F.col("t").startswith("nuts_id="))
    return tokens.select(F.col("t").substr(F.lit(len("nuts_id=") + 1), F.length("t")).alias("nuts_id")).distinct()


def plan(regions: DataFrame, present: DataFrame, reupload: bool) -> DataFrame:
    """nuts_id, action ('write' / 'skip'), n_rows."""
    marked = regions.join(present.withColumn("_present", F.lit(True)), "nuts_id", "left")
    action = F.lit("write") if reupload else F.when(F.col("_present").isNull(), "write").otherwise("skip")
    return marked.select("nuts_id", action.alias("action"), "n_rows")


def region_counts(b: DataFrame) -> DataFrame:
    return b.groupBy("nuts_id").agg(F.count(F.lit(1)).alias("n_rows"))


def write_regions(b: DataFrame, writes: DataFrame, out: str, profile=None, replace: bool = False) -> list[str]:
    """Write the rows of the regions planned for writing (one job); with
    ``replace`` they replace earlier copies of those regions. When that job
    fails, each region is retried alone so one bad region cannot stop the
    others; returns the regions that still failed."""
    # one short row per region: without the hint a large table is shuffled by
    # region, and its largest region is read by one task
    rows = b.join(F.broadcast(writes.select("nuts_id")), "nuts_id", "left_semi")
    rows = profile(rows) if profile else rows
    try:
        export.write_by_region(rows, out, replace)
        return []
    except Exception:
        failed = []
        # one row per planned region (a few hundred at most): one job each
        for r in [x.nuts_id for x in writes.select("nuts_id").collect()]:
            try:
                export.write_by_region(rows.filter(F.col("nuts_id") == r), out, replace)
            except Exception:
                failed.append(r)
        return failed
