"""Inventory, catalogue and region search against plain-Python versions."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from buildstock.operators import inventory, regions


def py_partition_values(key: str) -> dict:
    out = {}
    for seg in key.split("/"):
        if "=" in seg:
            name, value = seg.split("=", 1)
            out[name] = value
    return out


def test_partition_values_edge_keys(spark):
    # made-up keys for the test: repeated token, two '=' in one segment, no token
    keys = ["v1/buildings/parquet/nuts_id=FR1/nuts_id=FR11/x.parquet", "v1/a=b=c/f", "v1/plain/file", ".hidden"]
    df = spark.createDataFrame([(k, 1) for k in keys], "key string, size_bytes long")
    got = {(r.key, r.name): r.value for r in inventory.partition_values(df).collect()}
    assert got == {(keys[0], "nuts_id"): "FR11", (keys[1], "a"): "b=c"}
    parts = {(r.version, r.nuts_id): r.object_count for r in inventory.partitions(df).collect()}
    assert parts == {("v1", "FR11"): 1}


def score(q: str, name: str) -> float:
    q, s = q.strip().lower(), name.lower()
    if q == s:
        return 1.0
    if s.startswith(q):
        return 0.9
    if q in s:
        return 0.7
    m = sum(1 for i in range(min(len(q), len(s))) if q[i] == s[i])
    return m / max(len(q), len(s)) * 0.5


def test_code_level():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("FR",), ("FR1",), ("FR11",), ("FR111",), ("FR10001",)], "c string")
    assert [r.l for r in df.select(regions.code_level(F.col("c")).alias("l")).collect()] == [0, 1, 2, 3, 3]
