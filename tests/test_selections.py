"""Envelope filters, block sizes and height quartiles against plain Python."""

from __future__ import annotations

import math
import struct
from collections import defaultdict

import pytest

from buildstock.plans import buildings, publish
from tests.conftest import data_root


def rings(wkb: bytes) -> list[list[list[tuple[float, float]]]]:
    """Polygons of a little-endian WKB geometry, each a list of rings."""
    at = 0

    def take(kind: str):
        nonlocal at
        values = struct.unpack_from("<" + kind, wkb, at)
        at += struct.calcsize("<" + kind)
        return values

    def polygon():
        return [[take("dd") for _ in range(take("I")[0])] for _ in range(take("I")[0])]

    kind = take("BI")[1]
    if kind == 3:
        return [polygon()]
    return [polygon() for _ in range(take("I")[0]) if take("BI")]


def area(ring: list[tuple[float, float]]) -> float:
    x0, y0 = ring[0]
    return abs(sum((x - x0) * (v - y0) - (u - x0) * (y - y0) for (x, y), (u, v) in zip(ring, ring[1:] + ring[:1]))) / 2


@pytest.fixture(scope="module")
def rows(spark, root):
    return spark.read.parquet(f"{root}/footprints.parquet").select("id", "nuts_id", "height", "bbox", "geometry").collect()


def envelope(r) -> tuple[float, ...]:
    if r.bbox is not None and all(v is not None for v in r.bbox):
        return tuple(r.bbox)
    points = [p for polygon in rings(r.geometry) for ring in polygon for p in ring]
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def test_envelope_filters(spark, root, rows):
    boxes = {r.id: envelope(r) for r in rows}
    # the edges of the query box run through buildings on two sides
    first, last = (sorted(boxes.values())[len(boxes) * k // 4] for k in (1, 3))
    ys = sorted(b[1] for b in boxes.values())
    q = ((first[0] + first[2]) / 2, ys[len(ys) // 8], (last[0] + last[2]) / 2, ys[-len(ys) // 8])
    within = {i for i, b in boxes.items() if b[0] >= q[0] and b[1] >= q[1] and b[2] <= q[2] and b[3] <= q[3]}
    touching = {i for i, b in boxes.items() if b[0] <= q[2] and b[2] >= q[0] and b[1] <= q[3] and b[3] >= q[1]}
    assert within and within < touching < set(boxes)
    assert {r.id for r in buildings.bbox_within(spark, root, q).collect()} == within
    assert {r.id for r in buildings.bbox_intersects(spark, root, q).collect()} == touching


def test_block_sizes(spark, root, rows):
    blocks = defaultdict(list)
    for r in rows:
        block, seq = r.id.split("-")
        size = sum(area(p[0]) - sum(map(area, p[1:])) for p in rings(r.geometry))
        blocks[block].append((int(seq), size))
    found = {r.block_id: r for r in buildings.block_sizes(spark, root).collect()}
    assert set(found) == set(blocks)
    for block, members in blocks.items():
        r = found[block]
        assert (r.n_buildings, r.max_seq) == (len(members), max(s for s, _ in members))
        assert r.area == pytest.approx(sum(a for _, a in members), abs=0.01)


def test_height_quartiles(spark, root, rows):
    heights = defaultdict(list)
    for r in rows:
        if r.height is not None and not math.isnan(r.height):
            heights[r.nuts_id].append(r.height)
    found = {r.nuts_id: r for r in buildings.height_quantiles_approx(spark, root).collect()}
    assert set(found) == set(heights)
    for region, values in heights.items():
        values.sort()
        want = [values[math.ceil(q * len(values)) - 1] for q in (0.25, 0.5, 0.75)]
        assert [found[region].p25, found[region].p50, found[region].p75] == want


def test_uploaded_rows_are_sorted(spark, tmp_path):
    out = tmp_path / "lake"
    publish.incremental_region_upload(spark, data_root("sf0.001"), reupload=True, out=str(out)).collect()
    files = list(out.rglob("*.parquet"))
    assert files
    for file in files:
        stored = spark.read.parquet(str(file)).select("geometry_source", "region_id", "city_id", "id").collect()
        keys = [(r[0].split("-")[0], r[1], r[2] or "", r[3]) for r in stored]
        assert keys == sorted(keys)
