"""Rows stored along a space-filling curve, checked against the files' own footers."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from buildstock.operators import layout
from buildstock.plans import publish
from buildstock.session import cut_lineage
from tests.conftest import data_root


def test_curve_key_interleaves_cells(spark):
    points = [(0, 0), (2, 0), (0, 2), (2, 2), (4, 0), (5_000_000, 3_000_000), (-7, 1e9)]

    def plain(x, y):
        cells = [min(max(int(c // 2), 0), 2**22 - 1) for c in (x, y)]
        return sum((c >> i & 1) << (2 * i + k) for i in range(22) for k, c in enumerate(cells))

    rows = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double")
    found = rows.select("x", "y", layout.curve_key(F.col("x"), F.col("y")).alias("key")).collect()
    assert [r.key for r in found] == [plain(r.x, r.y) for r in found]
    assert sorted(r.key for r in found)[:4] == [0, 1, 2, 3]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_row_groups_equal_the_footers(spark, tmp_path, sf):
    root, out = data_root(sf), str(tmp_path / "layout")
    found = {r.nuts_id: r for r in publish.bbox_sorted_layout(spark, root, out).collect()}
    table = spark.read.parquet(f"{root}/footprints.parquet")
    assert {k: r.n_rows for k, r in found.items()} == {r.nuts_id: r["count"] for r in table.groupBy("nuts_id").count().collect()}

    envelopes = {r.id: r for r in spark.read.parquet(f"{out}/after").select("id", "nuts_id", "bbox.*").collect()}
    first = {n: min(i for i, r in envelopes.items() if r.nuts_id == n) for n in found}
    for name in ("before", "after"):
        hits = dict.fromkeys(found, 0)
        groups, skipped = dict.fromkeys(found, 0), dict.fromkeys(found, 0)
        for path in glob.glob(f"{out}/{name}/*/*.parquet"):
            region = path.split("nuts_id=")[1].split("/")[0]
            e = envelopes[first[region]]
            x, y = (e.xmin + e.xmax) / 2, (e.ymin + e.ymax) / 2
            meets = lambda a: a["xmax"] >= x - 500 and a["xmin"] <= x + 500 and a["ymax"] >= y - 500 and a["ymin"] <= y + 500
            file = pq.ParquetFile(path)
            for g in range(file.num_row_groups):
                boxes = [r["bbox"] for r in file.read_row_group(g, columns=["bbox"]).to_pylist()]
                assert len(boxes) <= layout.ROWS_PER_GROUP
                own = sum(map(meets, boxes))
                columns = [file.metadata.row_group(g).column(c) for c in range(file.metadata.num_columns)]
                known = {c.path_in_schema: c.statistics for c in columns if c.path_in_schema.startswith("bbox.")}
                extent = {f: getattr(known[f"bbox.{f}"], "min" if f.endswith("min") else "max") for f in ("xmin", "ymin", "xmax", "ymax")}
                groups[region] += 1
                skipped[region] += not meets(extent)
                hits[region] += own
                assert meets(extent) or not own
        assert hits == {k: r.n_hits for k, r in found.items()}
        assert groups == {k: r[f"groups_{name}"] for k, r in found.items()}
        assert skipped == {k: r[f"skipped_{name}"] for k, r in found.items()}
    if sf == "sf0.01":
        assert sum(r.skipped_after for r in found.values()) >= sum(r.skipped_before for r in found.values())
    # nothing but the envelopes changes
    rest = [c for c in table.columns if c != "bbox"]
    assert set(spark.read.parquet(f"{out}/after").columns) == set(table.columns)
    assert spark.read.parquet(f"{out}/after").select(*rest).exceptAll(table.select(*rest)).count() == 0


def test_rows_meet_their_box_without_a_shuffle(spark, tmp_path):
    """Made-up rows: one comes twice, one has no envelope, one no region, one region no box."""
    path = str(tmp_path / "rows")
    bbox = "bbox struct<xmin: double, ymin: double, xmax: double, ymax: double>"
    near, far = (0.0, 0.0, 1.0, 1.0), (50.0, 50.0, 51.0, 51.0)
    data = [("A", near), ("A", near), ("A", far), ("A", None), ("B", far), (None, near), ("C", near)]
    spark.createDataFrame(data, f"nuts_id string, {bbox}").coalesce(1).write.parquet(path)
    boxes = cut_lineage(spark.createDataFrame([("A", 1.0, 1.0, 9.0, 9.0), ("B", 1.0, 1.0, 9.0, 9.0)], "nuts_id string, x0 double, y0 double, x1 double, y1 double"))
    groups = layout.group_extents(spark.read.parquet(path), boxes)
    assert sorted(map(tuple, groups.collect())) == [("A", 4, 2, False), ("B", 1, 0, True)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = layout.group_extents(spark.read.parquet(path), boxes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
