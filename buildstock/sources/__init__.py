"""Table readers. Every read declares its schema; NaN is normalised to NULL.

``root`` is the folder (local, HDFS or object store) holding one Parquet
dataset per table, ``{root}/{table}.parquet``; a dataset may be a single file
or a folder of files, Hive-partitioned or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildstock.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column) -> Column:
    """NaN and NULL both mean 'no value'; keep only NULL so ordering and
    aggregates never see NaN (Spark sorts NaN above every number)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def normalise_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every top-level double column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def read(spark: SparkSession, root: str, name: str, normalise: bool = True) -> DataFrame:
    """Read one table with its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    return normalise_nan(df) if normalise else df


def footprints(spark: SparkSession, root: str, normalise: bool = True) -> DataFrame:
    """The published building table (one row per building)."""
    return read(spark, root, "footprints", normalise)


def source_footprints(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "source_footprints")


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "predictions")


def admin_areas(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "admin_areas")


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup table delivered as CSV with a header, read with the
    table's declared schema (for example the tag harmonisation table)."""
    return spark.read.schema(TABLES[name]).option("header", "true").csv(path)
