"""Geometry Columns over WKB footprints (EPSG:3035 metres).

Each function returns a Column backed by an Arrow-batched pandas UDF: the
WKB is decoded once per batch and all arithmetic runs in numpy. Anything
that does not need the vertices (projections, grids, filters) stays in
plain Spark expressions elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from buildstock.functions import planar, wkb


def _once(udf):
    """Mark a geometry UDF non-deterministic. Catalyst then evaluates each
    call once where it is written, instead of copying a deterministic call
    into later filters and projections (each copy decodes the WKB again)."""
    return udf.asNondeterministic()

MEASURES = T.StructType(
    [
        T.StructField("area", T.DoubleType()),
        T.StructField("perimeter", T.DoubleType()),
        T.StructField("cx", T.DoubleType()),
        T.StructField("cy", T.DoubleType()),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("x0", T.DoubleType()),
        T.StructField("y0", T.DoubleType()),
        T.StructField("n_parts", T.IntegerType()),
        T.StructField("n_holes", T.IntegerType()),
        T.StructField("n_vertices", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
    ]
)


@pandas_udf(MEASURES)
def _measures(g: pd.Series) -> pd.DataFrame:
    m = wkb.measures(g.tolist())
    out = pd.DataFrame({k: m[k] for k in ("area", "perimeter", "cx", "cy", "xmin", "ymin", "xmax", "ymax", "x0", "y0")})
    valid = m["valid"]
    for k in ("n_parts", "n_holes", "n_vertices"):
        out[k] = pd.array(np.where(valid, m[k], 0), dtype="Int32")
        out.loc[~valid, k] = pd.NA
    out["valid"] = valid
    return out


_measures = _once(_measures)


def measures(geometry: Column) -> Column:
    """Struct of area, perimeter, centroid (cx, cy), envelope, first vertex
    (x0, y0), part/hole/vertex counts and a decode flag."""
    return _measures(geometry)


@pandas_udf(T.StringType())
def _wkt(g: pd.Series) -> pd.Series:
    return pd.Series([wkb.to_wkt(wkb.parse(b)) for b in g], dtype=object)


_wkt = _once(_wkt)


def wkt(geometry: Column) -> Column:
    """WKT text with shortest round-trip numbers; unclosed rings closed."""
    return _wkt(geometry)


REPAIRED = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("geometry", T.BinaryType()),
    ]
)


@pandas_udf(REPAIRED)
def _repair(g: pd.Series) -> pd.DataFrame:
    status, area, geom = [], [], []
    for b in g:
        s, parts = planar.repair(wkb.parse(b))
        status.append(s)
        if parts is None:
            area.append(np.nan)
            geom.append(None)
        else:
            area.append(wkb.area_of(parts))
            geom.append(bytes(b) if s == "valid" else wkb.encode(parts))
    return pd.DataFrame({"status": status, "area": area, "geometry": geom})


_repair = _once(_repair)


def repair(geometry: Column) -> Column:
    return _repair(geometry)


SHAPE = T.StructType(
    [
        T.StructField("perimeter", T.DoubleType()),
        T.StructField("n_corners", T.IntegerType()),
        T.StructField("longest_axis", T.DoubleType()),
        T.StructField("elongation", T.DoubleType()),
        T.StructField("convexity", T.DoubleType()),
        T.StructField("squareness", T.DoubleType()),
    ]
)


@pandas_udf(SHAPE)
def _shape(g: pd.Series) -> pd.DataFrame:
    names = SHAPE.fieldNames()
    missing = (np.nan, None, *[np.nan] * (len(names) - 2))
    found = [planar.shape_descriptors(wkb.parse(b)) for b in g]
    out = pd.DataFrame([tuple(d.values()) if d else missing for d in found], columns=names)
    out["n_corners"] = pd.array(out["n_corners"], dtype="Int32")
    return out


_shape = _once(_shape)


def shape(geometry: Column) -> Column:
    """Shape descriptors of the outer ring of the largest part (NULL when the
    geometry has no area)."""
    return _shape(geometry)


OVERLAY = T.StructType(
    [
        T.StructField("inter", T.DoubleType()),
        T.StructField("area_a", T.DoubleType()),
        T.StructField("area_b", T.DoubleType()),
    ]
)


@pandas_udf(OVERLAY)
def _overlay(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("inter", "area_a", "area_b"), planar.overlay_areas_batch(a.tolist(), b.tolist()))))


_overlay = _once(_overlay)


def overlay(a: Column, b: Column) -> Column:
    """Struct(inter = |a ∩ b|, area_a, area_b) by exact slab decomposition."""
    return _overlay(a, b)


@pandas_udf(OVERLAY)
def _overlay_union(a: pd.Series, bs: pd.Series) -> pd.DataFrame:
    res = [planar.overlay_areas(wkb.parse(x), [wkb.parse(y) for y in ys]) for x, ys in zip(a, bs)]
    return pd.DataFrame(res, columns=["inter", "area_a", "area_b"])


_overlay_union = _once(_overlay_union)


def overlay_union(a: Column, bs: Column) -> Column:
    """Struct(inter = |a ∩ ∪bs|, area_a, area_b = |∪bs|) for an array of WKB."""
    return _overlay_union(a, bs)


@pandas_udf(T.BooleanType())
def _within(a: pd.Series, b: pd.Series, tol: pd.Series) -> pd.Series:
    if len(a) == 0:
        return pd.Series([], dtype=bool)
    return pd.Series(planar.within_distance_batch(a.tolist(), b.tolist(), float(tol.iloc[0])))


_within = _once(_within)


def within_distance(a: Column, b: Column, tol: float) -> Column:
    """True when polygons a and b lie within ``tol`` metres of each other."""
    return _within(a, b, F.lit(float(tol)))


@pandas_udf(T.DoubleType())
def _hausdorff(a: pd.Series, b: pd.Series) -> pd.Series:
    rings = [[wkb.outer_ring_of_largest_part(wkb.parse(g)) for g in side] for side in (a, b)]
    return pd.Series(planar.hausdorff_batch(*rings), dtype="float64")


_hausdorff = _once(_hausdorff)


def hausdorff(a: Column, b: Column) -> Column:
    """Symmetric Hausdorff distance between the outer outlines of a and b."""
    return _hausdorff(a, b)


@pandas_udf(T.BooleanType())
def _contains(g: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
    parsed = {b: wkb.parse(b) for b in set(g)}  # many points share a polygon
    return pd.Series([planar.contains_point(parsed[b], float(px), float(py)) for b, px, py in zip(g, x, y)])


_contains = _once(_contains)


def contains_point(geometry: Column, x: Column, y: Column) -> Column:
    """Point in polygon with the boundary counted as inside."""
    return _contains(geometry, x, y)


VERTEX_FIELDS = [
    T.StructField("part", T.IntegerType()),
    T.StructField("ring", T.IntegerType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
]


def explode_vertices(df: DataFrame, key_cols: list[str], geometry_col: str = "geometry") -> DataFrame:
    """One row per stored vertex: keys, part, ring, seq, x, y (no shuffle)."""
    key_fields = [df.schema[k] for k in key_cols]
    schema = T.StructType(key_fields + VERTEX_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            b = wkb.Batch(pdf[geometry_col].tolist())
            if len(b.v_ring) == 0:
                continue
            v_part = b.ring_part[b.v_ring]
            # ring number within its part (0 = outer): position since the
            # first ring of the same (row, part)
            n_r = len(b.ring_len)
            new_part = np.ones(n_r, dtype=bool)
            new_part[1:] = (b.ring_row[1:] != b.ring_row[:-1]) | (b.ring_part[1:] != b.ring_part[:-1])
            first = np.maximum.accumulate(np.where(new_part, np.arange(n_r), 0))
            ring_idx_in_part = np.arange(n_r) - first
            seq = np.arange(len(b.v_ring)) - b.ring_start[b.v_ring]
            out = pd.DataFrame({k: pdf[k].to_numpy()[b.v_row] for k in key_cols})
            out["part"] = v_part.astype("int32")
            out["ring"] = ring_idx_in_part[b.v_ring].astype("int32")
            out["seq"] = seq.astype("int32")
            out["x"] = b.coords[:, 0]
            out["y"] = b.coords[:, 1]
            yield out

    return df.select(*key_cols, geometry_col).mapInPandas(run, schema)
