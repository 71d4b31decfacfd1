"""Object-store inventory: partition values from keys, grouping of building
files into (version, NUTS2) partitions, listings and bundles.

Keys follow ``{version}/buildings/{format}/nuts_id={code}/{file}``. All
parsing is per-row array expressions (split / filter / element_at), so
listing millions of keys is a projection plus one aggregation.
"""

from __future__ import annotations

import posixpath
import shutil
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buildstock.session import cut_lineage


PUBLIC_BUCKET = "bstock-public"
# Dataset versions by number, as used in map filters and file paths.
VERSION_LABELS = {1: "v0.1", 2: "msft24"}
UNSPECIFIED = "unspecified"


def segments(key: Column) -> Column:
    return F.split(key, "/")


def partition_pairs(key: Column) -> Column:
    """Array of (name, value) for every '/' segment containing '='; name is
    the text before its first '=', value the rest. When a name repeats, only
    its last segment is kept."""
    pairs = F.transform(
        F.filter(segments(key), lambda s: s.contains("=")),
        lambda s: F.struct(
            F.substring_index(s, "=", 1).alias("name"),
            F.substring(s, F.instr(s, "=") + 1, F.length(s)).alias("value"),
        ),
    )
    return F.filter(
        pairs,
        lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))), lambda q: q["name"] == p["name"]),
    )


def partition_values(objects: DataFrame) -> DataFrame:
    """One row per (key, partition name) with its value (no shuffle)."""
    return objects.select("key", F.inline(partition_pairs(F.col("key"))))


def nuts_of_key(key: Column) -> Column:
    """Value of the last 'nuts_id=' segment, else 'unspecified'."""
    hits = F.filter(segments(key), lambda s: s.contains("=") & (F.substring_index(s, "=", 1) == "nuts_id"))
    last = F.element_at(hits, -1)
    return F.when(F.size(hits) > 0, F.substring(last, F.instr(last, "=") + 1, F.length(last))).otherwise(
        F.lit(UNSPECIFIED)
    )


def building_objects(objects: DataFrame) -> DataFrame:
    """Keys with at least two segments whose second is 'buildings', with
    version and nuts_id parsed."""
    seg = segments(F.col("key"))
    return objects.filter((F.size(seg) >= 2) & (F.element_at(seg, 2) == "buildings")).withColumns(
        {"version": F.element_at(seg, 1), "nuts_id": nuts_of_key(F.col("key"))}
    )


def format_filter(key: Column, fmt: str) -> Column:
    return key.contains(f"/{fmt}/")


def partitions(objects: DataFrame, fmt: str | None = None) -> DataFrame:
    """One row per (version, nuts_id) of building objects: object count,
    total bytes and the sorted key list. With ``fmt`` the counts and keys
    cover only that format, but every partition is kept (zero when empty)."""
    b = building_objects(objects)
    hit = format_filter(F.col("key"), fmt) if fmt else F.lit(True)
    return b.groupBy("version", "nuts_id").agg(
        F.count_if(hit).cast("bigint").alias("object_count"),
        F.coalesce(F.sum(F.when(hit, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("total_size_bytes"),
        F.sort_array(F.collect_list(F.when(hit, F.col("key")))).alias("keys"),
    )


def list_prefix(version: str, path: str = "") -> str:
    """'{version}/' + path without leading '/' and with one trailing '/'."""
    p = path.lstrip("/")
    if not p:
        return f"{version}/"
    return f"{version}/{p.rstrip('/')}/"


def files_under(objects: DataFrame, version: str, path: str = "", bucket: str = PUBLIC_BUCKET) -> DataFrame:
    prefix = list_prefix(version, path)
    return objects.filter(F.col("key").startswith(prefix)).select(
        "key", "size_bytes", F.concat(F.lit(f"s3://{bucket}/"), F.col("key")).alias("s3_uri")
    )


def totals(listing: DataFrame) -> DataFrame:
    """Object count and total bytes (0 on an empty listing)."""
    return listing.agg(
        F.count(F.lit(1)).alias("object_count"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_size_bytes")
    )


def partition_files(objects: DataFrame, version: str, nuts_id: str) -> DataFrame:
    b = building_objects(objects)
    return b.filter((F.col("version") == version) & (F.col("nuts_id") == nuts_id)).select("key", "size_bytes")


def bundle(objects: DataFrame, version: str, prefix: str, fmt: str) -> DataFrame:
    """Objects of one format for every partition of ``version`` whose code
    starts with ``prefix``, with their entry name in the bundle."""
    b = building_objects(objects)
    return b.filter(
        (F.col("version") == version) & format_filter(F.col("key"), fmt) & F.col("nuts_id").startswith(prefix)
    ).select("key", "nuts_id", "size_bytes", F.element_at(segments(F.col("key")), -1).alias("entry_name"))


def copy_objects(listed: DataFrame, store: str, out: str) -> DataFrame:
    """Copies the listed objects (key) from ``store`` to ``out``, both an
    absolute path or URI that every executor reaches, and returns key and
    copied_bytes. Tasks stream one object at a time, so size doesn't matter; a
    repeated task writes the same objects again. Missing objects end the job."""

    def copied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, source_root = fs.FileSystem.from_uri(store)
        target, target_root = fs.FileSystem.from_uri(out)
        for batch in batches:
            sizes = []
            for key in batch["key"]:
                path = posixpath.join(target_root, key)
                target.create_dir(posixpath.dirname(path), recursive=True)
                with source.open_input_stream(posixpath.join(source_root, key), compression=None) as read, \
                        target.open_output_stream(path, compression=None) as write:
                    shutil.copyfileobj(read, write, 8 << 20)
                    sizes.append(write.tell())
            yield pd.DataFrame({"key": batch["key"], "copied_bytes": sizes})

    return cut_lineage(listed.select("key").distinct().mapInPandas(copied, "key string, copied_bytes bigint"))


def scan(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Inventory of a real folder or bucket prefix: key (path relative to
    ``root``), size and modification time. Only file metadata is selected,
    so the file contents are never read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    marker = root.split("://")[-1].rstrip("/") + "/"
    df = reader.load(root).select("path", "length", "modificationTime")
    key = F.expr(f"substring(path, instr(path, '{marker}') + {len(marker)})")
    return df.select(
        key.alias("key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified")
    )


def version_label(number: Column) -> Column:
    """Version label of a version number; NULL for unknown numbers."""
    expr = F.lit(None).cast("string")
    for k, v in VERSION_LABELS.items():
        expr = F.when(number == k, F.lit(v)).otherwise(expr)
    return expr


def version_of_key(key: Column) -> Column:
    """First path segment of a key."""
    return F.split_part(key, F.lit("/"), F.lit(1))
