"""Geometry kernel against closed forms, round trips and brute force."""

from __future__ import annotations

import math
import struct
import tracemalloc

import numpy as np
import pytest

from buildstock.functions import geometry, planar
from tests.conftest import data_root as data_root_for


def rect(x0, y0, w, h, close=True):
    pts = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h)]
    return np.array(pts + [pts[0]] if close else pts, dtype=float)


def poly(*rings):
    return [list(rings)]


X0, Y0 = 4_000_000.0, 3_000_000.0

# Hand-built shapes, including the broken ones the table is known to hold.
SHAPES = {
    "rectangle": (poly(rect(X0, Y0, 7, 8)), 56.0, 30.0, (X0 + 3.5, Y0 + 4)),
    "unclosed": (poly(rect(X0, Y0, 6, 10, close=False)), 60.0, 32.0, (X0 + 3, Y0 + 5)),
    "courtyard": (poly(rect(X0, Y0, 10, 10), rect(X0 + 3, Y0 + 3, 4, 4)[::-1]), 84.0, 56.0, (X0 + 5, Y0 + 5)),
    "two_parts": ([[rect(X0, Y0, 2, 2)], [rect(X0 + 10, Y0, 2, 2)]], 8.0, 16.0, (X0 + 6, Y0 + 1)),
    "repeated_vertex": (
        poly(np.array([(X0, Y0), (X0, Y0), (X0 + 4, Y0), (X0 + 4, Y0 + 4), (X0, Y0 + 4), (X0, Y0)])),
        16.0, 16.0, (X0 + 2, Y0 + 2)),
    "zero_area": (poly(np.array([(X0, Y0), (X0 + 5, Y0), (X0, Y0)])), 0.0, 10.0, (None, None)),
    "l_shape": (
        poly(np.array([(X0, Y0), (X0 + 6, Y0), (X0 + 6, Y0 + 2), (X0 + 2, Y0 + 2), (X0 + 2, Y0 + 6), (X0, Y0 + 6), (X0, Y0)])),
        20.0, 24.0, (X0 + (12 * 3 + 8 * 1) / 20, Y0 + (12 * 1 + 8 * 4) / 20)),
}


def test_overlay_rectangles_closed_form():
    rng = np.random.default_rng(7)
    for _ in range(200):
        ax, ay, aw, ah = rng.uniform(0, 10, 4) + [0, 0, 1, 1]
        bx, by, bw, bh = rng.uniform(0, 10, 4) + [0, 0, 1, 1]
        ix = max(0.0, min(ax + aw, bx + bw) - max(ax, bx))
        iy = max(0.0, min(ay + ah, by + bh) - max(ay, by))
        inter, area_a, area_b = planar.overlay_areas(poly(rect(X0 + ax, Y0 + ay, aw, ah)), [poly(rect(X0 + bx, Y0 + by, bw, bh))])
        assert inter == pytest.approx(ix * iy, abs=1e-6)
        assert area_a == pytest.approx(aw * ah, abs=1e-6)
        assert area_b == pytest.approx(bw * bh, abs=1e-6)


def test_overlay_union_and_holes():
    a = poly(rect(0, 0, 10, 10), rect(3, 3, 4, 4)[::-1])
    b1, b2 = poly(rect(0, 0, 5, 10)), poly(rect(4, 0, 6, 10))
    inter, area_a, union_b = planar.overlay_areas(a, [b1, b2])
    assert area_a == pytest.approx(84.0)
    assert union_b == pytest.approx(100.0)
    assert inter == pytest.approx(84.0)
    # shared wall only: no overlap
    inter, _, _ = planar.overlay_areas(poly(rect(0, 0, 7, 8)), [poly(rect(7, 0, 7, 8))])
    assert inter == pytest.approx(0.0)


def test_distance_and_containment():
    a = poly(rect(0, 0, 7, 8))
    assert planar.within_distance(a, poly(rect(7.005, 0, 5, 5)), 0.01)
    assert not planar.within_distance(a, poly(rect(7.02, 0, 5, 5)), 0.01)
    assert planar.within_distance(poly(rect(0, 0, 10, 10)), poly(rect(2, 2, 1, 1)), 0.01)
    assert planar.contains_point(a, 7.0, 4.0)
    assert not planar.contains_point(a, 7.1, 4.0)


def test_shape_descriptors_rectangle():
    d = planar.shape_descriptors(poly(rect(X0, Y0, 8, 2)))
    assert d["n_corners"] == 4 and d["convexity"] == pytest.approx(1.0) and d["squareness"] == pytest.approx(0.0)
    assert d["longest_axis"] == pytest.approx(8.0) and d["elongation"] == pytest.approx(0.75)


def test_rebuilt_boundaries_match_children(spark, tmp_path):
    from buildstock import sources
    from buildstock.operators import regions
    from buildstock.plans import buildings

    root = data_root_for("sf0.001")
    rebuilt = regions.rebuild_missing_boundaries(sources.admin_areas(spark, root)).collect()
    assert rebuilt, "the boundary table has an area without geometry"
    for r in rebuilt:
        assert r.geometry is not None and r.n_children > 0
        assert r.area == pytest.approx(r.children_area, rel=1e-9)
    out = str(tmp_path / "boundaries")
    fixed = buildings.region_code_repair(spark, root, boundaries_out=out)
    assert spark.read.parquet(out).count() == len(rebuilt)
    level3 = {a.area_id for a in spark.read.parquet(f"{root}/admin_areas.parquet").filter("level = 3").collect()}
    assert {r.region_fixed for r in fixed.collect()} <= level3 | {None}


def test_hausdorff_of_many_pairs():
    square = np.array([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)])
    rings = [square, square + 3.0, None, square * 5.0]
    got = planar.hausdorff_batch([square] * 4, rings, at_once=20)
    assert np.isnan(got[2]) and np.allclose(got[[0, 1, 3]], [0.0, 18**0.5, 32**0.5])


# two footprints with crossings so close to a wall that no number lies between
CLOSE = (
    poly(np.array([(2639605.73, 1440006.0), (2639612.43, 1440006.0), (2639612.43, 1440018.07), (2639605.73, 1440018.07), (2639605.73, 1440006.0)])),
    poly(np.array([(2639605.11, 1440009.01), (2639611.81, 1440009.01), (2639611.81, 1440015.6485), (2639609.13, 1440015.6485),
                   (2639609.13, 1440021.08), (2639605.11, 1440021.08), (2639605.11, 1440009.01)])),
)


def test_coverage_of_almost_touching_crossings():
    w, inside, cover = planar.coverage(CLOSE[0], [CLOSE[1]])
    assert w[inside & cover[:, 0]].sum() == pytest.approx(planar.overlay_areas(CLOSE[0], [CLOSE[1]])[0])
