"""Physical plans: filters reach the Parquet scan, columns are pruned, and
spatial joins are equi-joins (never cartesian or nested loops)."""

from __future__ import annotations

import pytest

from buildstock.operators.spatial import point_pairs
from buildstock.plans import buildings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_both_predicates(spark, root):
    p = plan(buildings.tall_buildings_by_region(spark, root))
    assert "StringStartsWith(nuts_id,FR)" in p and "GreaterThan(height,50.0)" in p
    assert "ReadSchema: struct<height:double,nuts_id:string>" in p


def test_bbox_filter_pushes_nested_fields(spark, root):
    p = plan(buildings.bbox_within(spark, root))
    assert "bbox.xmin" in p and "PushedFilters" in p


def test_city_and_prefix_filters_pushed(spark, root):
    assert "EqualTo(city_id,FR10001)" in plan(buildings.city_buildings(spark, root))
    assert "StringStartsWith(region_id,DEB3)" in plan(buildings.region_prefix_buildings(spark, root))


def test_neighbours_are_joined_without_a_broadcast(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("b", 3.0, 4.0)], "id string, x double, y double")
    pairs = point_pairs(points, radius=5.0)
    assert "Broadcast" not in plan(pairs)
    assert {(r.l_id, r.r_id) for r in pairs.collect()} == {("a", "b"), ("b", "a")}
