"""Reading tables, stored intermediate results and look-ups with hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildstock.session import scratch_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: later
    steps neither repeat the work nor depend on executors staying alive."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, groups: DataFrame, keys: list[str], members: str, hot_share: float = 0.001) -> DataFrame:
    """``rows`` joined with the one row of ``groups`` that has their ``keys``.

    ``members`` counts the rows of each group. At most ``1 / hot_share``
    groups can hold more than that share of all rows, so those are broadcast;
    the others are joined by shuffle, where none can fill a task.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    hot = F.col(members) > total * hot_share
    heavy = F.broadcast(groups.filter(hot))
    return rows.join(heavy, keys).unionByName(
        rows.join(F.broadcast(groups.filter(hot).select(keys)), keys, "left_anti").join(groups.filter(~hot), keys)
    )
