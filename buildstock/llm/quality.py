"""Quality scores from a generalised additive model with pair terms.

Every feature has a look-up table over its bins, learnt by boosting shallow
trees on one feature at a time, in turns; the strongest pairs of features get
tables of their own. A score is the sum of the values that a text's bins point
to, so each part of it can be read off.

The model is fitted on at most ``SAMPLE`` labelled rows, chosen by a hash of
the id. Labels that are null or contradict each other for one id are left out;
without usable labels every score is 0.5. Null texts count as empty and are
scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.llm.features import measured, style

SAMPLE = 20_000
BINS, COARSE = 32, 8
ROUNDS, RATE, PAIRS = 150, 0.1, 5


@dataclass
class Additive:
    edges: np.ndarray  # inner bin edges, one row per feature
    single: np.ndarray  # value by feature and bin
    pairs: list[tuple[int, int]]
    double: np.ndarray  # value by pair and coarse bins
    start: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.start + self.single[np.arange(b.shape[1]), b].sum(axis=1)
        coarse = b * COARSE // BINS
        for k, (i, j) in enumerate(self.pairs):
            total += self.double[k, coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Step function over bins with up to 2**depth steps."""
    g, h = gradient.sum(), weight.sum()
    out = np.full(len(gradient), g / (h + 1.0))
    if depth and len(gradient) > 1:
        left_g, left_h = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        gain = left_g**2 / (left_h + 1.0) + (g - left_g) ** 2 / (h - left_h + 1.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g * g / (h + 1.0) + 1e-9:
            out[:cut], out[cut:] = _tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One cut along the first feature, then one along the second on each side."""
    best, most = np.zeros_like(gradient), -1.0
    for cut in range(1, len(gradient)):
        table = np.vstack([np.tile(_tree(g.sum(axis=0), w.sum(axis=0), 1), (len(g), 1))
                           for g, w in ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:]))])
        gain = 2 * (table * gradient).sum() - (table**2 * weight).sum()
        if gain > most:
            best, most = table, gain
    return best


def fit(x: np.ndarray, y: np.ndarray) -> Additive:
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    n, features = x.shape
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Additive(np.quantile(x, quantiles, axis=0).T, np.zeros((features, BINS)), [], np.zeros((PAIRS, COARSE, COARSE)),
                     float(np.log(mean / (1 - mean))))
    b = model.bins(x)
    total = np.full(n, model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(features):
            g, h = slopes()
            step = RATE * _tree(np.bincount(b[:, f], g, BINS), np.bincount(b[:, f], h, BINS), 2)
            model.single[f] += step
            total += step[b[:, f]]
    coarse = b * COARSE // BINS

    def grid(i: int, j: int, v: np.ndarray) -> np.ndarray:
        return np.bincount(coarse[:, i] * COARSE + coarse[:, j], v, COARSE**2).reshape(COARSE, COARSE)

    g, h = slopes()
    gain = {(i, j): (grid(i, j, g) ** 2 / (grid(i, j, h) + 1.0)).sum() for i, j in combinations(range(features), 2)}
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    for _ in range(ROUNDS // 5):
        for k, (i, j) in enumerate(model.pairs):
            g, h = slopes()
            step = RATE * _pair_tree(grid(i, j, g), grid(i, j, h))
            model.double[k] += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def labelled(docs: DataFrame, labels: DataFrame, label: str, usable: Column, sample: int) -> DataFrame:
    """doc_id, text and ``label`` of at most ``sample`` rows with one clear label."""
    clear = (labels.filter(usable).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
             .filter("label = _most").drop("_most"))
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # at most `sample` pairs of an id and a label
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> Additive | None:
    rows = labelled(docs, labels, "quality", usable, sample)
    table = measured(rows, style).join(F.broadcast(rows.select("doc_id", "label").distinct()), "doc_id").toPandas()
    if table["label"].nunique() < 2:
        return None
    table = table.sort_values("doc_id")
    return fit(np.vstack(table["features"]), table["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Additive | None) -> DataFrame:
    """``docs`` columns are not kept: returns (doc_id, score) per row."""

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.vstack(features)) if len(features) else [], dtype=float)

    return measured(docs, style).select("doc_id", score("features").alias("score") if model else F.lit(0.5).alias("score"))


def keep_good(docs: DataFrame, model: Additive | None, least: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, all columns kept."""
    if model is None:
        return docs

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        from buildstock.llm.shingles import slices
        import pyarrow as pa

        parts = [model.score(style(data, offsets)) for _, data, offsets in slices(pa.array(text, pa.large_string(), from_pandas=True))]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.select(F.struct("*").alias("row")).filter(score("row.text") >= least).select("row.*")
