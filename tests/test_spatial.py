"""Spatial jobs against brute force over all pairs of the small tables."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from buildstock.operators import spatial


def _env(parts):
    v = np.concatenate([ring for p in parts for ring in p])
    return v[:, 0].min(), v[:, 1].min(), v[:, 0].max(), v[:, 1].max()


@pytest.mark.parametrize("wide", [False, True])
def test_envelope_pairs_each_pair_once(spark, wide):
    """With ``wide``, some made-up envelopes span a street, a city and the continent."""
    rng = np.random.default_rng(5)
    boxes = [("c0", -3e6, -3e6, 3e6, 3e6), ("c1", -50.0, 100.0, 9_000.0, 130.0), ("c2", 390.0, 0.0, 1_200.0, 700.0), ("c3", 1e6, 1e6, 2e6, 2e6)] if wide else []
    for i in range(300):
        x, y = rng.uniform(0, 400, 2)
        w, h = rng.uniform(1, 120, 2)
        boxes.append((f"b{i:03d}", float(x), float(y), float(x + w), float(y + h)))
    df = spark.createDataFrame(boxes, "id string, xmin double, ymin double, xmax double, ymax double")
    got = [(r.l_id, r.r_id) for r in spatial.envelope_pairs(df, cell=30.0).collect()]
    want = {
        (a[0], b[0])
        for a, b in itertools.combinations(sorted(boxes), 2)
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    }
    assert len(got) == len(set(got)) and set(got) == want
    if wide:
        small, large = df.filter("id < 'c'"), df.filter("id >= 'c'")
        for left, right in ((small, large), (large, small)):
            found = sorted(tuple(sorted((r.l_id, r.r_id))) for r in spatial.envelope_pairs(left, right, cell=30.0).collect())
            assert found == sorted(p for p in want if p[0] < "c" <= p[1])
