"""Conflation steps against brute force over the small source table."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from buildstock.functions import planar


PRIO = {"gov": 0, "osm": 1, "msft": 2}


def box(x, y, w, h):
    return [[np.array([(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)], dtype=float)]]


@pytest.mark.parametrize("n", [1, 5, 9, 11, 13])
def test_best_subset_equals_brute_force_with_ties(n):
    """Whole-number boxes, some of them repeated: many subsets tie exactly."""
    rng = np.random.default_rng(n)
    for _ in range(6):
        boxes = [tuple(rng.integers(lo, hi) for lo, hi in [(-2, 28), (-3, 6), (2, 9), (3, 12)]) for _ in range(n)]
        boxes[-1] = boxes[0]
        ids = [f"m{i:02d}" for i in rng.permutation(n)]
        w, in_a, cover = planar.coverage(box(0, 0, 30, 10), [box(*b) for b in boxes])
        best = None
        for size in range(1, n + 1):
            for sub in itertools.combinations(range(n), size):
                hit = cover[:, sub].any(axis=1)
                key = (-round(w[in_a & hit].sum() / w[in_a | hit].sum(), 10), size, sorted(ids[i] for i in sub))
                best = key if best is None or key < best else best
        members, iou = planar.best_subset(w, in_a, cover, ids)
        assert iou == pytest.approx(-best[0], abs=1e-9)
        assert [ids[i] for i in members] == best[2]


def test_best_subset_has_no_limit_on_candidates():
    apart = [box(3 * i, 0, 2, 10) for i in range(70)]
    w, in_a, cover = planar.coverage(box(0, 0, 210, 10), apart)
    members, iou = planar.best_subset(w, in_a, cover, [f"{i:02d}" for i in range(70)])
    assert members == list(range(70)) and iou == pytest.approx(2 / 3)

    rng = np.random.default_rng(3)
    chained = [box(4 * i, rng.uniform(-3, 3), rng.uniform(5, 9), rng.uniform(6, 14)) for i in range(25)]
    w, in_a, cover = planar.coverage(box(0, 0, 100, 10), chained)
    members, iou = planar.best_subset(w, in_a, cover, [f"{i:02d}" for i in range(25)])
    hit = cover[:, members].any(axis=1)
    assert iou == pytest.approx(w[in_a & hit].sum() / w[in_a | hit].sum())
    for i in range(25):  # no single change improves it
        other = sorted(set(members) ^ {i})
        hit = cover[:, other].any(axis=1)
        assert w[in_a & hit].sum() / w[in_a | hit].sum() <= iou + 1e-12
