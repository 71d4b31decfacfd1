"""The download stream equals the batch job over the same posts, whatever the
order of deliveries and across restarts. All posts are made up."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from buildstock.operators import telemetry
from buildstock.sources.schemas import ACCESS_POSTS
from buildstock.streaming import downloads as stream

START = datetime(2026, 5, 1, 20, tzinfo=timezone.utc)


def post(number: int, seconds: float, delay_hours: float, ip: str, key: str | None):
    at = START + timedelta(seconds=seconds)
    record = {"eventName": "s3:ObjectAccessed:Get", "eventTime": at.isoformat().replace("+00:00", "Z"),
              "requestParameters": {"sourceIPAddress": ip}, "s3": {"object": {"key": key}}, "source": {"userAgent": "python"}}
    return number, at + timedelta(hours=delay_hours), json.dumps({"EventName": "x", "Key": "k", "Records": [record]})


def test_late_posts_and_restarts_equal_the_batch_job(spark, tmp_path):
    rng = random.Random(2)
    keys = ["v1/buildings/parquet/nuts_id=DE11/DE11.parquet", "v1/buildings/csv/FR10.csv", "short/key"]
    # bursts on both sides of midnight, so that a late record changes decisions of the next day
    posts = [post(k, rng.choice([0, 4 * 3600 - 90, 20 * 3600]) + rng.uniform(0, 400), 0, f"10.0.0.{rng.randrange(3)}", rng.choice(keys)) for k in range(240)]
    posts += [post(900, 4 * 3600 - 95, 10, "10.0.0.1", keys[0]), post(901, 4 * 3600 - 91, 40, "10.0.0.2", keys[1]), post(902, 5, 0, "10.0.0.1", None)]
    posts.append((903, START, "{broken"))
    table = spark.createDataFrame(posts, ACCESS_POSTS)
    folder, sink, counts = (str(tmp_path / x) for x in ("deliveries", "sink", "counts"))
    late = F.col("post_id").between(900, 901)
    for part in (table.filter("post_id % 2 = 1 AND post_id < 900"), table.filter("post_id % 2 = 0").filter(~late), table.filter("post_id = 903"), table.filter(late)):
        part.coalesce(1).write.mode("append").parquet(folder)
        # each call starts anew from the checkpoint
        stream.run_downloads(spark, folder, sink, str(tmp_path / "checkpoint"), counts)

    want = telemetry.downloads(table)
    got = stream.read_downloads(spark, sink).select(want.columns)
    assert got.count() == want.count() > 20
    assert got.exceptAll(want).count() == 0
    hourly = want.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "region").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("ip").alias("n_ips"))
    assert sorted(stream.read_hourly(spark, counts).select(hourly.columns).collect()) == sorted(hourly.collect())
    assert {r.reason for r in spark.read.parquet(f"{sink}_quarantine").collect()} == {"unparsable body", "null key"}

    # a replayed batch changes nothing
    before = sorted(got.collect())
    stream._update(sink, counts)(table.filter(late), 3)
    assert sorted(stream.read_downloads(spark, sink).select(want.columns).collect()) == before


def test_only_records_that_can_be_replaced_are_joined(spark):
    """Made-up record ids: repeated ones, one without a post, posts beside and among the new ones."""
    ids = "post_id long, pos int"
    known = spark.createDataFrame([(1, 0), (1, 0), (4, 0), (5, 0), (5, 1), (6, 0), (9, 0), (None, 0)], ids)
    new = spark.createDataFrame([(4, 0), (4, 0), (5, 1), (7, 0)], ids)
    left = stream._without(known, new)
    assert sorted((r.post_id or 0, r.pos) for r in left.collect()) == [(0, 0), (1, 0), (1, 0), (5, 0), (6, 0), (9, 0)]
    others = left._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "Join" not in others
    assert stream._without(known, new.filter("false")).count() == known.count()
