"""Publishing jobs: validated ingest, incremental region upload, export
profiles and the two-phase version publish."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildstock import sources
from buildstock.operators import export, ingest, inventory, layout
from buildstock.session import cut_lineage, scratch_path


def buildings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the delivered building rows, quarantine the rejected ones
    with a reason, write the rest partitioned by nuts_id and sorted within
    each region; returns rows written and quarantined per nuts_id."""
    target = out or scratch_path(spark, "ingest")
    raw = sources.footprints(spark, root, normalise=False)
    valid, rejected = ingest.validate(raw)
    checked = cut_lineage(valid.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected))
    export.write_by_region(checked.filter(F.col("reason").isNull()).drop("reason"), f"{target}/buildings", replace=True)
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "nuts_id"
    ).parquet(f"{target}/quarantine")
    return checked.groupBy("nuts_id").agg(
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
    )


def _present(spark: SparkSession, objects: DataFrame, out: str, version: str, fmt: str) -> DataFrame:
    """Regions present in the listing or already in the target folder. Only a
    missing folder counts as empty: after a refused listing regions would be
    written twice."""
    listed = ingest.present_regions(objects, version, fmt)
    try:
        written = inventory.scan(spark, out, "*.parquet")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return listed
    return listed.unionByName(ingest.present_regions(written, version, fmt)).distinct()


def _upload(spark, b, objects, out, version, fmt, reupload, profile=None) -> DataFrame:
    regions = ingest.region_counts(b)
    planned = ingest.plan(regions, _present(spark, objects, out, version, fmt), reupload)
    planned = cut_lineage(planned)
    writes = planned.filter(F.col("action") == "write")
    failed = ingest.write_regions(b, writes, f"{out}/{version}/buildings/{fmt}", profile, replace=reupload)
    action = F.when(F.col("nuts_id").isin(failed), F.lit("failed")).otherwise(F.col("action")) if failed else F.col("action")
    return planned.select("nuts_id", F.lit(fmt).alias("format"), action.alias("action"), "n_rows")


def incremental_region_upload(
    spark: SparkSession, root: str, version: str = "v0.1", reupload: bool = False, out: str | None = None
) -> DataFrame:
    """Write region partitions of ``version`` that are not yet present (all
    of them with ``reupload``) under {version}/buildings/parquet/nuts_id=X."""
    target = out or scratch_path(spark, "lake")
    b = sources.footprints(spark, root, normalise=False)
    objects = sources.read(spark, root, "lake_objects")
    return _upload(spark, b, objects, target, version, "parquet", reupload).select("nuts_id", "action", "n_rows")


def export_gpkg_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """GeoPackage-style rows of every building, written one file set per region."""
    rows = export.gpkg_profile(sources.footprints(spark, root, normalise=False))
    export.write_by_region(rows, out or scratch_path(spark, "export_gpkg"))
    return rows


def export_shp_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shapefile-style rows of every building, written one file set per region."""
    rows = export.shp_profile(sources.footprints(spark, root, normalise=False))
    export.write_by_region(rows, out or scratch_path(spark, "export_shp"))
    return rows


def version_publish(
    spark: SparkSession,
    root: str,
    version: str = "v0.2",
    reupload: bool = False,
    run_upload: bool = True,
    run_conversion: bool = True,
    out: str | None = None,
) -> DataFrame:
    """Upload missing region partitions (parquet), then convert each region
    into every export format not yet present. The conversion starts after
    the upload has finished; a failing (region, format) is reported as
    'failed' without stopping the others."""
    target = out or scratch_path(spark, "lake")
    b = sources.footprints(spark, root, normalise=False)
    objects = sources.read(spark, root, "lake_objects")
    phases = []
    if run_upload:
        phases.append(_upload(spark, b, objects, target, version, "parquet", reupload))
    if run_conversion:
        for fmt, profile in export.PROFILES.items():
            phases.append(_upload(spark, b, objects, target, version, fmt, reupload, profile))
    if not phases:
        return spark.createDataFrame([], "nuts_id string, format string, action string")
    out_df = phases[0]
    for p in phases[1:]:
        out_df = out_df.unionByName(p)
    return out_df.select("nuts_id", "format", "action")


def bbox_sorted_layout(spark: SparkSession, root: str, out: str | None = None, box_metres: float = 1_000.0) -> DataFrame:
    """Write every region twice, in the published order (``before``) and along
    a space-filling curve (``after``), and compare how many row groups a filter
    for a box in the region skips.

    The box lies around the building with the region's smallest id. Both
    layouts stay in ``out`` with complete envelopes in ``bbox``.
    """
    target = out or scratch_path(spark, "layout")
    b = layout.with_envelope(sources.footprints(spark, root, normalise=False))
    export.write_by_region(b, f"{target}/before", rows_per_group=layout.ROWS_PER_GROUP)
    curve = layout.curve_key(layout.centre("x"), layout.centre("y"))
    export.write_by_region(b, f"{target}/after", order=[curve], rows_per_group=layout.ROWS_PER_GROUP)

    stored = {name: spark.read.schema(b.schema).parquet(f"{target}/{name}") for name in ("before", "after")}
    first = stored["after"].groupBy("nuts_id").agg(F.min_by(F.struct(layout.centre("x").alias("x"), layout.centre("y").alias("y")), "id").alias("c"))
    half = box_metres / 2
    boxes = cut_lineage(first.select(
        "nuts_id", (F.col("c.x") - half).alias("x0"), (F.col("c.y") - half).alias("y0"), (F.col("c.x") + half).alias("x1"), (F.col("c.y") + half).alias("y1")))
    groups = [layout.group_extents(rows, boxes).withColumn("layout", F.lit(name)) for name, rows in stored.items()]
    own = lambda name: F.col("layout") == name
    return groups[0].unionByName(groups[1]).groupBy("nuts_id").agg(
        F.sum(F.when(own("after"), F.col("n_rows"))).alias("n_rows"),
        F.sum(F.when(own("after"), F.col("n_hits"))).alias("n_hits"),
        *(column for name in stored for column in (
            F.count_if(own(name)).cast("int").alias(f"groups_{name}"),
            F.count_if(own(name) & F.col("skipped")).cast("int").alias(f"skipped_{name}"))))
