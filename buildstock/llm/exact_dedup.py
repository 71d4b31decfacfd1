"""Exact duplicates by a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct
text seen so far. A new batch is grouped by digest, sort-merge anti-joined
with the index (which needs no shuffle of the index) and appended.

Two texts are equal when they are identical after removing ASCII white space.
A null text counts as empty; all empty texts are equal. Rows with a null
``doc_id`` take part and are kept only if no row with an id has their text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buildstock.llm.tables import look_up, store
from buildstock.session import scratch_path


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text without ASCII white space."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", ""), 256)


class DigestIndex:
    """Index of known texts in ``path``; created there if absent.

    ``buckets`` is fixed when the index is created and must be given again
    when it is opened later; by default it is the session's shuffle width.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        """(text_sha256, keep_id), one row per distinct text."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the texts of ``docs`` that are new and say which rows stay.

        Returns one row per input row: doc_id, keep_id (the row that stands
        for the text: the one indexed earlier, else the longest of this batch,
        then the one with the smallest id), group_size (rows of this batch with
        the text), kept, text_sha256.
        """
        known = store(
            docs.select("doc_id", digest(F.col("text")).alias("text_sha256"),
                        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")),
            "digests",
        )
        preferred = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("u"), F.col("doc_id").alias("id"))
        groups = known.groupBy("text_sha256").agg(F.min(preferred)["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        new = groups.join(self.rows().select("text_sha256"), "text_sha256", "left_anti")
        (new.select("text_sha256", F.col("keep_id").cast("long")).write.mode("append").format("parquet")
            .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table))
        standing = groups.drop("keep_id").join(self.rows(), "text_sha256")
        return look_up(known, standing, ["text_sha256"], "group_size").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )


def exact_groups(docs: DataFrame) -> DataFrame:
    """``DigestIndex.add`` on an empty index: the duplicates within ``docs``."""
    return DigestIndex(docs.sparkSession, scratch_path(docs.sparkSession, "digest-index")).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of rows that
    repeat both id and text, one."""
    kept = exact_groups(docs).filter("kept").select(F.col("doc_id").alias("_id"), "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("_id"), digest(F.col("row.text")).alias("text_sha256"))
    on = rows["_id"].eqNullSafe(kept["_id"]) & (rows["text_sha256"] == kept["text_sha256"])
    copies = Window.partitionBy("_id", "text_sha256").orderBy(F.length("row.text").desc(), F.xxhash64("row.text"))
    return rows.join(kept, on, "left_semi").withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").select("row.*")
