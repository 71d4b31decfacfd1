"""Small Column and DataFrame helpers."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import functions as F

from buildstock import sources
from buildstock.operators import attrs, filters, regions, telemetry


def test_text_helpers(spark):
    df = spark.createDataFrame([(" Yes ",), ("0",), (None,), ("ON",)], "t string")
    assert [r.b for r in df.select(attrs.truthy(F.col("t")).alias("b")).collect()] == [True, False, False, True]
    t = spark.createDataFrame([("residential",), ("non-residential",), (None,)], "t string")
    assert [r.l for r in t.select(attrs.type_label(F.col("t")).alias("l")).collect()] == ["RE", "NR", "other"]


def test_key_encoding_round_trip(spark):
    # made-up object keys for the test
    keys = ["v0.2/buildings/parquet/nuts_id=FR11/FR11.parquet", "v0.2/a b/c+d/é~x*y.zip"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.e for r in df.select(telemetry.encode_key(F.col("k")).alias("e")).collect()]
    assert got == [quote(k) for k in keys]
    back = spark.createDataFrame([(g,) for g in got], "raw_key string").select(telemetry.decode_key(F.col("raw_key")).alias("d"))
    assert [r.d for r in back.collect()] == keys


def test_fingerprint_and_labels(spark):
    import hashlib

    df = spark.createDataFrame([("10.0.0.1", "v/k"), ("unknown", "x")], "ip string, key string")
    got = [r.f for r in df.select(telemetry.fingerprint(F.col("ip"), F.col("key")).alias("f")).collect()]
    assert got == [hashlib.md5(b"10.0.0.1:v/k").hexdigest(), hashlib.md5(b"unknown:x").hexdigest()]
    lab = spark.createDataFrame([("Île", "FR10")], "n string, c string").select(regions.suggestion_label(F.col("n"), F.col("c")).alias("l"))
    label = lab.first().l
    assert label == "Île [FR10]"
    assert spark.createDataFrame([(label,)], "t string").select(regions.code_from_label(F.col("t"))).first()[0] == "FR10"


def test_core_projection_prunes_scan(spark, root):
    df = filters.core(sources.footprints(spark, root, normalise=False))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "geometry" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert df.columns == list(filters.CORE_COLUMNS)


def test_inferred_flag_readings(spark):
    df = spark.createDataFrame([("osm", "osm"), ("osm", None), (None, "msft")], "type_source string, geometry_source string")
    sql = [r.f for r in df.select(attrs.is_inferred("type").alias("f")).collect()]
    pandas = [r.f for r in df.select(attrs.is_inferred("type", null_as=True).alias("f")).collect()]
    assert sql == [False, None, None] and pandas == [False, True, True]
