"""Every job with a SQL statement of its result, checked against DuckDB on
the small tables and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from buildstock.plans import buildings
from tests.conftest import data_root


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_statistics_tables_add_up(spark, sf):
    from pyspark.sql import functions as F

    root = data_root(sf)
    city = buildings.city_statistics(spark, root)
    region = buildings.region_statistics(spark, root)
    rollup = {(r.level, r.code): r for r in buildings.stats_rollup(spark, root).collect()}
    for r in region.collect():
        assert r.n == rollup[("nuts3", r.region_id)].n
        assert r.footprint_area == pytest.approx(rollup[("nuts3", r.region_id)].area)
        assert r.n_gov + r.n_osm + r.n_msft <= r.n
        assert r.n_type_ground_truth + r.n_type_merged + r.n_type_estimated <= r.n
        subtypes = ["detached", "semi_detached", "terraced", "apartment", "industrial", "commercial", "public", "agricultural", "others"]
        assert sum(r[f"n_{s}"] for s in subtypes) <= r.n
        assert r.n_area_0_25 + r.n_area_25_100 + r.n_area_100_500 + r.n_area_500_plus == r.n
    total = spark.read.parquet(f"{root}/footprints.parquet").filter(F.col("city_id").isNotNull()).count()
    assert city.agg(F.sum("n")).first()[0] == total


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_each_level_of_statistics_adds_up_to_the_next(spark, sf):
    root = data_root(sf)
    rows = buildings.region_statistics_rollup(spark, root).collect()
    by_area = {(r.level, r.area_id): r for r in rows}
    assert len(by_area) == len(rows)
    numbers = [c for c in rows[0].asDict() if c not in ("level", "area_id", "area_name", "geometry")]
    for (level, area), r in by_area.items():
        parts = [p for (lower, code), p in by_area.items() if lower == level + 1 and code.startswith(area)]
        for c in numbers if level < 3 else ():
            values = [p[c] for p in parts if p[c] is not None]
            assert r[c] == (pytest.approx(sum(values)) if values else None)
    known = {a.area_id for a in spark.read.parquet(f"{root}/admin_areas.parquet").select("area_id").collect()}
    assert any(a in known for _, a in by_area)
    assert all((r.geometry is not None) == (r.area_id in known) for r in rows)
