"""Download analytics over the object-access feed (batch form).

The streaming forms of the same pipeline are in ``buildstock.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buildstock import sources
from buildstock.operators import telemetry


def _kept_downloads(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.downloads(sources.read(spark, root, "access_posts"))


def downloads_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Every object GET record with a key, marked new (kept) or repeat."""
    records, _ = telemetry.parse_posts(sources.read(spark, root, "access_posts"))
    gets, _ = telemetry.object_gets(records)
    return telemetry.first_seen(gets).select("post_id", "pos", "ip", "object_key", "event_time", "kept")


def download_counts_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Kept downloads for every grouping set of (version, format, country,
    method); ``grouping`` is the bitmask of rolled-up dimensions."""
    d = _kept_downloads(spark, root)
    return d.cube("version", "format", "country", "method").agg(
        F.grouping_id().cast("int").alias("grouping"), F.count(F.lit(1)).alias("n")
    ).select("version", "format", "country", "method", "grouping", "n")


def distinct_downloaders_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per region (HyperLogLog++,
    relative standard deviation ``rsd``; sketches merge map-side)."""
    d = _kept_downloads(spark, root)
    return d.groupBy("region").agg(F.approx_count_distinct("ip", rsd).alias("n_ips"))


def top_downloaded_objects(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most downloaded keys per calendar month (UTC), ties by key."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    d = _kept_downloads(spark, root).withColumn("month", telemetry.utc_field(F.col("event_time"), "yyyy-MM", tz))
    counts = d.groupBy("month", "object_key").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month").orderBy(F.desc("n"), "object_key")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "object_key", "n")
    )


def download_method_share(spark: SparkSession, root: str) -> DataFrame:
    """Kept downloads per access method with their share and the number
    sent without a user agent."""
    d = _kept_downloads(spark, root)
    per = d.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("user_agent") == telemetry.UNKNOWN).alias("n_unknown_agent")
    )
    return per.select("method", "n", (F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy())).alias("pct"), "n_unknown_agent")
