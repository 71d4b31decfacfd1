"""Empty selections, refused listings and isolated vertices."""

from __future__ import annotations

import pytest

from buildstock import sources
from buildstock.operators import inventory, stats
from buildstock.plans import publish


def test_coverage_of_no_buildings(spark, root):
    rows = stats.coverage(sources.footprints(spark, root).filter("false")).collect()
    assert len(rows) == 5 and all(r.total_pct is None for r in rows)


def test_refused_listing_is_not_an_empty_target(spark, root, monkeypatch):
    def refused(*_):
        raise PermissionError("listing refused")

    objects = sources.read(spark, root, "lake_objects")
    publish._present(spark, objects, f"{root}/no-such-folder", "v0.1", "parquet").count()
    monkeypatch.setattr(inventory, "scan", refused)
    with pytest.raises(PermissionError):
        publish._present(spark, objects, root, "v0.1", "parquet")
