"""Ingest, upload, export profiles and publishing."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from buildstock.plans import publish
from tests.conftest import data_root


def test_ingest_accounts_for_every_row(spark, tmp_path):
    root = data_root("odd")
    out = str(tmp_path / "ingest")
    counts = {r.nuts_id: r for r in publish.buildings_ingest(spark, root, out=out).collect()}
    raw = spark.read.parquet(f"{root}/footprints.parquet").groupBy("nuts_id").count().collect()
    for r in raw:
        assert counts[r.nuts_id].rows_written + counts[r.nuts_id].rows_quarantined == r["count"]
    written = spark.read.parquet(f"{out}/buildings")
    assert written.count() == sum(c.rows_written for c in counts.values())
    assert written.groupBy("id").count().filter("count > 1").count() == 0
    dbl = [f.name for f in written.schema.fields if f.dataType.typeName() == "double"]
    assert written.filter(" OR ".join(f"isnan({c})" for c in dbl)).count() == 0
    if sum(c.rows_quarantined for c in counts.values()):
        q = spark.read.parquet(f"{out}/quarantine")
        assert q.filter(F.col("reason").isNull()).count() == 0
    before = sorted(written.select("id", "nuts_id", "height").collect())
    again = {r.nuts_id: r for r in publish.buildings_ingest(spark, root, out=out).collect()}
    assert again == counts
    assert sorted(spark.read.parquet(f"{out}/buildings").select("id", "nuts_id", "height").collect()) == before


def test_upload_skips_present_and_is_idempotent(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "lake")
    first = {r.nuts_id: r.action for r in publish.incremental_region_upload(spark, root, out=out).collect()}
    assert "write" in first.values()
    for r, a in first.items():
        assert os.path.isdir(f"{out}/v0.1/buildings/parquet/nuts_id={r}") == (a == "write")
    second = publish.incremental_region_upload(spark, root, out=out).collect()
    assert all(r.action == "skip" for r in second)
    forced = publish.incremental_region_upload(spark, root, reupload=True, out=out).collect()
    assert all(r.action == "write" for r in forced)


def test_export_profiles(spark, tmp_path):
    root = data_root("odd")
    g = publish.export_gpkg_profile(spark, root, out=str(tmp_path / "g"))
    raw = {r.id: r for r in spark.read.parquet(f"{root}/footprints.parquet").collect()}
    for r in g.collect():
        src = raw[r.id]
        for c in ("type_source_ids", "height_source_ids"):
            want = None if src[c] is None else json.dumps(list(src[c]), separators=(",", ":"), ensure_ascii=False)
            assert r[c] == want
        assert r.subtype_raw == src.subtype_raw
    s = publish.export_shp_profile(spark, root, out=str(tmp_path / "s"))
    assert all(len(c) <= 10 for c in s.columns) and len(s.columns) == len(g.columns)
    assert dict(s.dtypes)["const_yr"] == "double"
    assert os.path.isdir(str(tmp_path / "s")) and any(p.startswith("nuts_id=") for p in os.listdir(tmp_path / "s"))


def test_publish_phases(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "lake")
    rows = publish.version_publish(spark, root, out=out).collect()
    n_regions = spark.read.parquet(f"{root}/footprints.parquet").select("nuts_id").distinct().count()
    assert len(rows) == 3 * n_regions
    assert {r.format for r in rows} == {"parquet", "gpkg", "shp"}
    only_upload = publish.version_publish(spark, root, run_conversion=False, out=out).collect()
    assert {r.format for r in only_upload} == {"parquet"} and all(r.action == "skip" for r in only_upload)


def test_regions_to_write_are_broadcast(spark, tmp_path, monkeypatch):
    from buildstock.operators import export, ingest

    plans = []
    monkeypatch.setattr(export, "write_by_region", lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    rows = spark.createDataFrame([("a", "FR11"), ("b", "DE11")], "id string, nuts_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for lists whose size Spark overrates
    try:
        assert ingest.write_regions(rows, rows.select("nuts_id").distinct(), str(tmp_path)) == []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0]
