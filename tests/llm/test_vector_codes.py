"""Vector codes against plain k-means in whole numbers. All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from buildstock.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string, code string"


def plain_codes(rows, rounds=4):
    """The same codebooks and codes by comparing every part with every entry."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 4
    parts = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(4)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest():
        return {i: [min((square(v[p], e), k) for k, e in enumerate(books[p])) for p in range(4)] for i, v in parts.items()}

    for _ in range(rounds):
        found = nearest()
        for p in range(4):
            for k in range(len(books[p])):
                own = [parts[i][p] for i in parts if found[i][p][1] == k]
                if own:
                    books[p][k] = tuple(sum(c) // len(own) for c in zip(*own))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in nearest().items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(20)]
    found = []
    for i in range(420):
        vector = [float(round((x + rng.gauss(0, 0.05)) * 256) / 256) for x in rng.choice(centres)]
        found.append((i * 3, vector, rng.choice([None, 1, 2]), "r", "c"))
    found += [(5_001 + i, found[i][1], 1, "r", "c") for i in range(40)]
    odd = [None, [0.1, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8]
    return found + [(10_000 + i, v, None, "r", "c") for i, v in enumerate(odd)]


def test_codes_equal_plain_k_means(spark, rows):
    found = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    expected, digest = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels = {r[0]: r[2] for r in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])


def test_bounds_spare_most_comparisons(spark, rows):
    """With bounds of an earlier round few entries are measured again."""
    import numpy as np
    x = np.array([[math.floor(1024 * c) for c in r[1]][:2] for r in rows[:420]])
    book = x[:64]
    near, lower, outer, _, _ = vector_codes.assign(x, book, 16)
    moved = np.full(64, 2)
    again, _, _, squares, needed = vector_codes.assign(x, book + 1, 16, moved, near, lower, outer)
    plain = ((x[:, None] - (book + 1)[None]) ** 2).sum(2)
    assert (again[:, 0] == plain.argmin(1)).all() and (squares == plain.min(1)).all()
    assert needed.mean() < 8


def test_few_and_no_vectors(spark, rows):
    docs = spark.createDataFrame(rows[:3], SCHEMA)
    assert vector_codes.vector_codes(docs).count() == 3
    assert vector_codes.vector_codes(docs.filter("false")).collect() == []
    with pytest.raises(ValueError):
        vector_codes.vector_codes(docs.withColumn("embedding", F.slice("embedding", 1, 7)))
