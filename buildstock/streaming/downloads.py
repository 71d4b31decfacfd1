"""Download telemetry as a stream, without loss however late a post arrives.

The sink holds every GET record with its enriched columns and whether it counts
as a download (``kept``), partitioned by UTC day. A micro-batch adds its records
and decides the 60-second lock of the touched (ip, key) pairs anew from their
earliest new record on. What lies before stays decided: the lock looks back one
download only. The result therefore equals the batch job over all posts
delivered so far, in whatever order they come, and no watermark drops any.

A batch reads and rewrites only days from its earliest record on. After a
failure it is replayed: its own records are replaced, not repeated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildstock.operators import telemetry
from buildstock.session import cut_lineage
from buildstock.sources.schemas import ACCESS_POSTS

PAIR = ["ip", "object_key"]
RECORD_ID = ["post_id", "pos"]
ENRICHED = ["version", "data_type", "format", "file_name", "region", "country", "method", "user_agent", "forward_user_agent"]
SINK = T.StructType(
    [T.StructField("event_time", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in PAIR + ENRICHED]
    + [T.StructField("post_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField("kept", T.BooleanType()), T.StructField("day", T.IntegerType())]
)
COUNTS = "window_start timestamp, region string, n long, n_ips long, day int"


def read_deliveries(spark: SparkSession, delivery_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Posts as delivered: Parquet files in ``delivery_dir``, oldest first."""
    return spark.readStream.schema(ACCESS_POSTS).option("maxFilesPerTrigger", files_per_batch).parquet(delivery_dir)


def quarantine(posts: DataFrame) -> DataFrame:
    """Unparsable bodies and GET records without a key, with a reason."""
    records, bad = telemetry.parse_posts(posts)
    _, null_key = telemetry.object_gets(records)
    return bad.select("post_id", "received_at", F.lit(None).cast("int").alias("pos"), "reason").unionByName(
        null_key.select("post_id", "received_at", "pos", "reason")
    )


def _write_days(rows: DataFrame, path: str, *order: str) -> None:
    """Replace the days in ``rows``, a large day spread over several tasks."""
    rows.repartitionByRange("day", *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _without(known: DataFrame, new: DataFrame) -> DataFrame:
    """``known`` records that ``new`` doesn't replace. Only posts within the range
    of the new ids can be replaced, so records of all others aren't shuffled."""
    lowest, highest = new.agg(F.min("post_id"), F.max("post_id")).first()
    in_range = F.col("post_id").between(F.lit(lowest), F.lit(highest))
    others = known.filter(~F.coalesce(in_range, F.lit(False)))
    return others.unionByName(known.filter(in_range).join(new.select(*RECORD_ID), RECORD_ID, "left_anti"))


def decide(known: DataFrame, new: DataFrame) -> DataFrame:
    """``known`` and ``new`` records with ``kept`` as the lock has it for all of
    them together; ``changed`` marks those decided anew."""
    since = new.groupBy(*PAIR).agg(F.min("event_time").alias("since"))
    lock = F.make_dt_interval(secs=F.lit(telemetry.LOCK_SECONDS))
    rows = _without(known, new).unionByName(new.withColumn("kept", F.lit(False))).join(since, PAIR, "left")
    # the download just before the first new record can still block it
    anew = (F.col("event_time") >= F.col("since")) | (F.col("kept") & (F.col("event_time") > F.col("since") - lock))
    rows = cut_lineage(rows.withColumn("changed", F.coalesce(anew, F.lit(False))).drop("since"))
    return rows.filter(~F.col("changed")).unionByName(telemetry.first_seen(rows.filter("changed").drop("kept")))


def _update(sink_dir: str, counts_dir: str | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        quarantine(batch).write.mode("overwrite").parquet(f"{sink_dir}_quarantine/batch={batch_id}")
        gets, _ = telemetry.object_gets(telemetry.parse_posts(batch)[0])
        day = telemetry.utc_field(F.col("event_time"), "yyyyMMdd", spark.conf.get("spark.sql.session.timeZone")).cast("int")
        new = cut_lineage(telemetry.enrich(gets, *RECORD_ID).withColumn("day", day))
        batch.unpersist()
        lock = timedelta(seconds=telemetry.LOCK_SECONDS)
        first = new.agg(F.min("event_time").alias("event_time")).select((F.col("event_time") - F.lit(lock)).alias("event_time")).select(day.alias("day")).first().day
        if first is None:
            return
        rows = cut_lineage(decide(spark.read.schema(SINK).parquet(sink_dir).filter(F.col("day") >= first), new))
        # the days between the earliest record of a batch and now are few
        days = [r.day for r in rows.filter("changed").select("day").distinct().collect()]
        rows = rows.filter(F.col("day").isin(days)).select(*SINK.fieldNames())
        _write_days(rows, sink_dir, "object_key", "ip")
        if counts_dir:
            counted = rows.groupBy("day", telemetry.hour_start(F.col("event_time")).alias("window_start"), "region").agg(
                F.count_if("kept").alias("n"), F.count_distinct(F.when(F.col("kept"), F.col("ip"))).alias("n_ips")
            )
            _write_days(counted, counts_dir, "window_start")

    return run


def run_downloads(
    spark: SparkSession,
    delivery_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    counts_dir: str | None = None,
    files_per_batch: int = 1,
    until_done: bool = True,
):
    """Keep ``sink_dir`` up to date with the deliveries (see ``read_downloads``)
    and write rejected input to ``{sink_dir}_quarantine``. With ``counts_dir``
    each batch also recounts the hours of the days it changed (see
    ``read_hourly``). With ``until_done`` the stream ends when everything
    delivered so far is done; it goes on from ``checkpoint_dir`` next time."""
    # both tables exist from the start: a batch reads what earlier ones wrote
    spark.createDataFrame([], SINK).write.mode("append").partitionBy("day").parquet(sink_dir)
    if counts_dir:
        spark.createDataFrame([], COUNTS).write.mode("append").partitionBy("day").parquet(counts_dir)
    writer = read_deliveries(spark, delivery_dir, files_per_batch).writeStream.foreachBatch(_update(sink_dir, counts_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    query = (writer.trigger(availableNow=True) if until_done else writer).start()
    if until_done:
        query.awaitTermination()
    return query


def read_downloads(spark: SparkSession, sink_dir: str) -> DataFrame:
    """De-duplicated, enriched downloads of all posts processed so far."""
    return spark.read.schema(SINK).parquet(sink_dir).filter("kept").drop("kept", "day", *RECORD_ID)


def read_hourly(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Downloads (n) and distinct addresses (n_ips) per hour and region."""
    return spark.read.schema(COUNTS).parquet(counts_dir).filter("n > 0").drop("day")
