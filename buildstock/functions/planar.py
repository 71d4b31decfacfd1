"""Exact planar algorithms on decoded polygons (numpy).

* ``overlay_areas``  |A ∩ ∪B|, |A| and |∪B| by slab decomposition: between
  consecutive x-breakpoints (vertices and edge crossings) the cross-section
  lengths are linear in x, so the midpoint rule is exact. Even-odd fill per
  polygon, union across the B polygons. Handles holes, concave shapes,
  shared walls and unclosed or zero-area rings.
* ``within_distance``, ``hausdorff``, ``contains_point``: segment geometry.
* ``convex_hull``, ``min_area_rectangle``, ``repair``: shape helpers.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np

from buildstock.functions import wkb


def _segment_crossing_xs(e: np.ndarray) -> np.ndarray:
    """x of every pairwise crossing point between segments in ``e``."""
    if len(e) < 2:
        return np.zeros(0)
    p = e[:, None, 0:2]
    r = (e[:, 2:4] - e[:, 0:2])[:, None, :]
    q = e[None, :, 0:2]
    s = (e[:, 2:4] - e[:, 0:2])[None, :, :]
    denom = r[..., 0] * s[..., 1] - r[..., 1] * s[..., 0]
    qp = q - p
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (qp[..., 0] * s[..., 1] - qp[..., 1] * s[..., 0]) / denom
        u = (qp[..., 0] * r[..., 1] - qp[..., 1] * r[..., 0]) / denom
        ok = (denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        return (p[..., 0] + t * r[..., 0])[ok]


def overlay_areas(a_parts, b_list) -> tuple[float, float, float]:
    """Return (|A ∩ ∪B|, |A|, |∪B|) for polygon A and polygons ``b_list``."""
    ea = wkb.edges(a_parts)
    ebs = [wkb.edges(b) for b in b_list]
    if len(ea) == 0:
        return 0.0, 0.0, 0.0
    origin = ea[0, 0:2].copy()
    shift = np.concatenate([origin, origin])
    groups = [ea - shift] + [eb - shift for eb in ebs if len(eb)]
    owners = np.concatenate([np.full(len(g), k) for k, g in enumerate(groups)])
    e = np.concatenate(groups)
    n_owner = len(groups)
    xs = np.unique(np.concatenate([e[:, 0], e[:, 2], _segment_crossing_xs(e)]))
    if len(xs) < 2:
        return 0.0, 0.0, 0.0
    xm = (xs[:-1] + xs[1:]) / 2.0
    width = np.diff(xs)
    x1, y1, x2, y2 = e[:, 0], e[:, 1], e[:, 2], e[:, 3]
    lo, hi = np.minimum(x1, x2), np.maximum(x1, x2)
    span = (lo[None, :] < xm[:, None]) & (xm[:, None] < hi[None, :])
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = (y2 - y1) / (x2 - x1)
        y = np.where(span, y1[None, :] + (xm[:, None] - x1[None, :]) * slope[None, :], np.nan)
    order = np.argsort(y, axis=1, kind="stable")
    ys = np.take_along_axis(y, order, axis=1)
    own = owners[order]
    valid = ~np.isnan(ys)
    toggles = np.zeros(ys.shape + (n_owner,), dtype=np.int64)
    rows, cols = np.nonzero(valid)
    toggles[rows, cols, own[rows, cols]] = 1
    parity = np.cumsum(toggles, axis=1) % 2
    in_a = parity[:, :-1, 0] == 1
    in_b = parity[:, :-1, 1:].any(axis=2) if n_owner > 1 else np.zeros_like(in_a)
    gaps = np.nan_to_num(ys[:, 1:] - ys[:, :-1])
    inter = float(np.sum(width * np.sum(gaps * (in_a & in_b), axis=1)))
    area_a = float(np.sum(width * np.sum(gaps * in_a, axis=1)))
    area_b = float(np.sum(width * np.sum(gaps * in_b, axis=1)))
    return inter, area_a, area_b


def _blocks(sizes: np.ndarray, at_once: int = 1_000_000) -> list[slice]:
    """Runs of items whose sizes add up to about ``at_once``: bounds the memory of ``_spread``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // at_once)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)])]


def _spread(first: np.ndarray, sizes: np.ndarray):
    """For every item k the numbers from first[k] on, sizes[k] of them: (k, number)."""
    item = np.repeat(np.arange(len(sizes)), sizes)
    return item, np.arange(len(item)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def covered_cells(geoms: list, group: np.ndarray, owner: np.ndarray):
    """Slab decomposition (see ``overlay_areas``) of many groups of polygons at once.

    ``geoms`` are WKB, those of one group in a row; ``owner`` numbers them within
    the group, from 0 on. Returns for every elementary cell that a polygon covers
    its group, its area and the owners over it as bits.
    """
    b = wkb.Batch(geoms)
    nxt, g = b.following(), group[b.v_row]
    n_groups = int(group[-1]) + 1 if len(group) else 0
    n = np.bincount(g, minlength=n_groups)
    end = np.cumsum(n)
    start = end - n
    p = b.coords - b.coords[start[g]]
    x1, y1, x2, y2 = p[:, 0], p[:, 1], p[nxt, 0], p[nxt, 1]
    lo, hi, y_lo, y_hi = np.minimum(x1, x2), np.maximum(x1, x2), np.minimum(y1, y2), np.maximum(y1, y2)
    dx, dy, bit = x2 - x1, y2 - y1, np.int64(1) << owner[b.v_row].astype(np.int64)

    # breakpoints: vertices, and crossings inside two edges
    xs, xg = [x1], [g]
    later = end[g] - np.arange(len(g)) - 1
    for part in _blocks(later):
        i, j = _spread(np.arange(len(g))[part] + 1, later[part])
        i = i + part.start
        near = (lo[i] <= hi[j]) & (lo[j] <= hi[i]) & (y_lo[i] <= y_hi[j]) & (y_lo[j] <= y_hi[i])
        i, j = i[near], j[near]
        qx, qy = x1[j] - x1[i], y1[j] - y1[i]
        with np.errstate(divide="ignore", invalid="ignore"):
            across = dx[i] * dy[j] - dy[i] * dx[j]
            t, u = (qx * dy[j] - qy * dx[j]) / across, (qx * dy[i] - qy * dx[i]) / across
            cross = (across != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        xs.append((x1[i] + t * dx[i])[cross])
        xg.append(g[i][cross])
    xs, xg = np.concatenate(xs), np.concatenate(xg)
    order = np.lexsort((xs, xg))
    xs, xg = xs[order], xg[order]
    mid = (xs[:-1] + xs[1:]) / 2.0
    slab = np.flatnonzero((xg[:-1] == xg[1:]) & (xs[:-1] < mid) & (mid < xs[1:]))
    mid, width, sg = mid[slab], (xs[1:] - xs[:-1])[slab], xg[slab]

    found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    for part in _blocks(n[sg]):
        k, e = _spread(start[sg[part]], n[sg[part]])
        k = k + part.start
        meets = (lo[e] < mid[k]) & (mid[k] < hi[e])
        k, e = k[meets], e[meets]
        if len(k) == 0:
            continue
        y = y1[e] + (mid[k] - x1[e]) * (dy[e] / dx[e])
        order = np.lexsort((y, k))
        k, e, y = k[order], e[order], y[order]
        inside = np.bitwise_xor.accumulate(bit[e])
        first = np.flatnonzero(np.diff(k, prepend=-1))
        before = np.where(first > 0, inside[first - 1], 0)
        inside ^= np.repeat(before, np.diff(np.append(first, len(k))))
        area = np.where(k[1:] == k[:-1], np.diff(y), 0.0) * width[k[:-1]]
        some = (area > 0) & (inside[:-1] != 0)
        found.append((sg[k[:-1]][some], area[some], inside[:-1][some]))
    cell_group, area, owners = zip(*found)
    return np.concatenate(cell_group), np.concatenate(area), np.concatenate(owners)


def overlay_areas_batch(a_geoms: list, b_geoms: list):
    """Arrays of |A ∩ B|, |A| and |B| for many pairs of WKB polygons; all 0 without an A."""
    n = len(a_geoms)
    both = [g for a, b in zip(a_geoms, b_geoms) for g in (a, b if a is not None else None)]
    at, area, owners = covered_cells(both, np.arange(2 * n) // 2, np.arange(2 * n) % 2)
    inter, in_a, in_b = (np.bincount(at, area * ((owners & bits) == bits), minlength=n) for bits in (3, 1, 2))
    return inter, in_a, in_b


def _point_segment_distance(pts: np.ndarray, segs: np.ndarray) -> np.ndarray:
    """(P, S) distances from points to segments."""
    a = segs[None, :, 0:2]
    d = (segs[:, 2:4] - segs[:, 0:2])[None, :, :]
    pa = pts[:, None, :] - a
    dd = np.sum(d * d, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(dd > 0, np.sum(pa * d, axis=2) / dd, 0.0)
    t = np.clip(t, 0.0, 1.0)
    closest = a + t[..., None] * d
    return np.hypot(pts[:, None, 0] - closest[..., 0], pts[:, None, 1] - closest[..., 1])


def _vertices(parts) -> np.ndarray:
    vs = [r for rings in parts or [] for r in rings if len(r)]
    return np.concatenate(vs) if vs else np.zeros((0, 2))


def _inside_even_odd(pts: np.ndarray, segs: np.ndarray) -> np.ndarray:
    """Even-odd ray test (boundary points undefined: check distance first)."""
    if len(segs) == 0 or len(pts) == 0:
        return np.zeros(len(pts), dtype=bool)
    x1, y1, x2, y2 = segs[:, 0], segs[:, 1], segs[:, 2], segs[:, 3]
    px, py = pts[:, 0:1], pts[:, 1:2]
    cond = (y1[None, :] > py) != (y2[None, :] > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = x1[None, :] + (py - y1[None, :]) * (x2 - x1)[None, :] / (y2 - y1)[None, :]
    hits = cond & (px < xint)
    return (np.sum(hits, axis=1) % 2) == 1


def _segments_cross(ea: np.ndarray, eb: np.ndarray) -> bool:
    p, r = ea[:, None, 0:2], (ea[:, 2:4] - ea[:, 0:2])[:, None, :]
    q, s = eb[None, :, 0:2], (eb[:, 2:4] - eb[:, 0:2])[None, :, :]
    denom = r[..., 0] * s[..., 1] - r[..., 1] * s[..., 0]
    qp = q - p
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (qp[..., 0] * s[..., 1] - qp[..., 1] * s[..., 0]) / denom
        u = (qp[..., 0] * r[..., 1] - qp[..., 1] * r[..., 0]) / denom
    return bool(np.any((denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)))


def within_distance(a_parts, b_parts, tol: float) -> bool:
    """True when the two polygons (areas, not just outlines) are within ``tol``."""
    ea, eb = wkb.edges(a_parts), wkb.edges(b_parts)
    va, vb = _vertices(a_parts), _vertices(b_parts)
    if len(ea) == 0 or len(eb) == 0:
        return False
    origin = ea[0, 0:2].copy()
    sh = np.concatenate([origin, origin])
    ea, eb, va, vb = ea - sh, eb - sh, va - origin, vb - origin
    d = min(_point_segment_distance(va, eb).min(), _point_segment_distance(vb, ea).min())
    if d <= tol or _segments_cross(ea, eb):
        return True
    return bool(_inside_even_odd(va[:1], eb).any() or _inside_even_odd(vb[:1], ea).any())


def hausdorff(a_ring: np.ndarray, b_ring: np.ndarray) -> float:
    """Symmetric Hausdorff distance between two closed outlines (vertex to segment)."""
    return float(hausdorff_batch([a_ring], [b_ring])[0])


def contains_point(parts, x: float, y: float, tol: float = 1e-9) -> bool:
    """Point in polygon, boundary counted as inside."""
    e = wkb.edges(parts)
    if len(e) == 0:
        return False
    origin = e[0, 0:2].copy()
    e = e - np.concatenate([origin, origin])
    p = np.array([[x, y]]) - origin
    if _point_segment_distance(p, e).min() <= tol:
        return True
    return bool(_inside_even_odd(p, e)[0])


def convex_hull(pts) -> list:
    """Monotone-chain convex hull (counter-clockwise, no repeated point) of
    a sequence of (x, y); plain float arithmetic, as footprints have few
    vertices."""
    p = sorted(set(map(tuple, pts)))
    if len(p) < 3:
        return p

    def half(points) -> list:
        chain = []
        for q in points:
            x, y = q
            while len(chain) >= 2:
                (ox, oy), (ax, ay) = chain[-2], chain[-1]
                if (ax - ox) * (y - oy) - (ay - oy) * (x - ox) > 0:
                    break
                chain.pop()
            chain.append(q)
        return chain[:-1]

    return half(p) + half(reversed(p))


def _polygon_area(pts) -> float:
    n = len(pts)
    x0, y0 = pts[0]
    acc = 0.0
    for i in range(n):
        x1, y1 = pts[i]
        x2, y2 = pts[(i + 1) % n]
        acc += (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
    return acc / 2.0


def min_area_rectangle(pts) -> tuple[float, float]:
    """(longer side, shorter side) of the minimum-area enclosing rectangle:
    one side of it lies on a hull edge, so every edge direction is tried."""
    return _rectangle_around(convex_hull(pts))


def _rectangle_around(h: list) -> tuple[float, float]:
    if len(h) < 3:
        if len(h) == 2:
            return math.hypot(h[1][0] - h[0][0], h[1][1] - h[0][1]), 0.0
        return 0.0, 0.0
    best = None
    n = len(h)
    for i in range(n):
        ex, ey = h[(i + 1) % n][0] - h[i][0], h[(i + 1) % n][1] - h[i][1]
        norm = math.hypot(ex, ey)
        if norm == 0:
            continue
        c, s_ = ex / norm, ey / norm
        us = [x * c + y * s_ for x, y in h]
        vs = [-x * s_ + y * c for x, y in h]
        w, hh = max(us) - min(us), max(vs) - min(vs)
        if best is None or w * hh < best[0]:
            best = (w * hh, max(w, hh), min(w, hh))
    return (best[1], best[2]) if best else (0.0, 0.0)


def shape_descriptors(parts, turn_threshold_deg: float = 10.0) -> dict | None:
    """Shape of the outer ring of the largest part."""
    ring = wkb.outer_ring_of_largest_part(parts)
    if ring is None:
        return None
    stored = ring.tolist()
    r = stored[:1] + [p for before, p in zip(stored, stored[1:]) if p != before]
    while len(r) > 1 and r[0] == r[-1]:
        r.pop()
    if len(r) < 3:
        return None
    x0, y0 = r[0]
    pts = [(x - x0, y - y0) for x, y in r]
    area = abs(_polygon_area(pts))
    if area == 0:
        return None
    n = len(pts)
    perimeter = 0.0
    angles = []
    for i in range(n):
        px, py = pts[i - 1]
        cx, cy = pts[i]
        nx, ny = pts[(i + 1) % n]
        perimeter += math.hypot(nx - cx, ny - cy)
        ax, ay, bx, by = cx - px, cy - py, nx - cx, ny - cy
        turn = math.degrees(math.atan2(ax * by - ay * bx, ax * bx + ay * by))
        if abs(turn) > turn_threshold_deg:
            angles.append(180.0 - abs(turn))
    hull = convex_hull(pts)
    longer, shorter = _rectangle_around(hull)
    hull_area = abs(_polygon_area(hull)) if len(hull) >= 3 else 0.0
    return {
        "perimeter": perimeter,
        "n_corners": len(angles),
        "longest_axis": longer,
        "elongation": 1.0 - shorter / longer if longer > 0 else float("nan"),
        "convexity": area / hull_area if hull_area > 0 else float("nan"),
        "squareness": sum(abs(a - 90.0) for a in angles) / len(angles) if angles else float("nan"),
    }


def repair(parts):
    """Close rings, drop consecutive repeats, orient outer CCW / holes CW.

    Returns (status, repaired parts or None): 'removed' when a ring is then
    unusable (fewer than 4 vertices or no area), else 'repaired' when something
    changed and 'valid' when nothing did.
    """
    if parts is None:
        return "removed", None
    changed = False
    usable = True
    out = []
    for rings in parts:
        new_rings = []
        for k, ring in enumerate(rings):
            r = ring
            if len(r):
                keep = np.ones(len(r), dtype=bool)
                keep[1:] = np.any(r[1:] != r[:-1], axis=1)
                r = r[keep]
                if len(r) and np.any(r[0] != r[-1]):
                    r = np.vstack([r, r[:1]])
            a = wkb.ring_signed_area(r)
            if (k == 0 and a < 0) or (k > 0 and a > 0):
                r = r[::-1]
            if len(r) != len(ring) or not np.array_equal(r, ring):
                changed = True
            if len(r) < 4 or a == 0:
                usable = False
            new_rings.append(np.ascontiguousarray(r))
        out.append(new_rings)
    if not usable or not out:
        return "removed", None
    return ("repaired", out) if changed else ("valid", parts)


def coverage(a_parts, b_list):
    """Slab decomposition of A against several polygons B_i.

    Returns (w, in_a, cover): for every elementary y-gap of every slab its
    area, whether it lies in A, and a row of flags telling which B_i cover it.
    The area of A shared with a union of some B_i is then
    ``w[in_a & cover[:, S].any(axis=1)].sum()``.
    """
    outlines = [wkb.edges(a_parts)] + [wkb.edges(b) for b in b_list]
    nothing = np.zeros(0), np.zeros(0, dtype=bool), np.zeros((0, len(b_list)), dtype=bool)
    if len(outlines[0]) == 0:
        return nothing
    owners = np.repeat(np.arange(len(outlines)), [len(o) for o in outlines])
    e = np.concatenate([o.reshape(-1, 4) for o in outlines]) - np.tile(outlines[0][0, 0:2], 2)
    xs = np.unique(np.concatenate([e[:, 0], e[:, 2], _segment_crossing_xs(e)]))
    x1, y1, x2, y2 = e.T
    lo, hi = np.minimum(x1, x2), np.maximum(x1, x2)
    found = [nothing]
    step = max(1, 4_000_000 // len(e))  # slabs at a time: bounds the slab x edge arrays
    for first in range(0, len(xs) - 1, step):
        edge = xs[first : first + step + 1]
        mid = (edge[:-1] + edge[1:]) / 2.0
        # between neighbouring doubles there is no middle: such a slab has no area
        apart = (edge[:-1] < mid) & (mid < edge[1:])
        slab, k = np.nonzero((lo < mid[:, None]) & (mid[:, None] < hi) & apart[:, None])
        if len(slab) == 0:
            continue
        y = y1[k] + (mid[slab] - x1[k]) * (y2[k] - y1[k]) / (x2[k] - x1[k])
        order = np.lexsort((y, slab))
        slab, k, y = slab[order], k[order], y[order]
        # a closed outline crosses each slab an even number of times, so the
        # flags are all false again where the next slab begins
        crossed = np.zeros((len(k), len(outlines)), dtype=bool)
        crossed[np.arange(len(k)), owners[k]] = True
        inside = np.logical_xor.accumulate(crossed, axis=0)[:-1]
        w = np.where(slab[1:] == slab[:-1], np.diff(y), 0.0) * np.diff(edge)[slab[:-1]]
        found.append((w[w > 0], inside[w > 0, 0], inside[w > 0, 1:]))
    w, in_a, cover = zip(*found)
    return np.concatenate(w), np.concatenate(in_a), np.concatenate(cover)


def _clusters(cover):
    """Columns of ``cover`` grouped so that columns of different groups never
    share a row."""
    touch = (cover.astype(np.float32).T @ cover.astype(np.float32)) > 0
    left, groups = set(range(cover.shape[1])), []
    while left:
        group, edge = set(), {min(left)}
        while edge:
            group |= edge
            edge = set(np.flatnonzero(touch[sorted(edge)].any(axis=0)).tolist()) - group
        groups.append(np.array(sorted(group)))
        left -= group
    return groups


def _best_columns(cover, gain, tol):
    """Columns whose union of rows has the largest summed ``gain``; ties (up
    to ``tol``) -> fewer columns, then the lexicographically smaller list.

    Branch and bound. A column that can add nothing whatever else is chosen is
    dropped, one that pays in any case is taken, and only the rest branches.
    """
    plus, minus = np.maximum(gain, 0.0), np.maximum(-gain, 0.0)
    best, members = 0.0, []
    stack = [(np.zeros(len(gain), dtype=bool), np.arange(cover.shape[1]), [])]
    while stack:
        covered, free, chosen = stack.pop()
        while len(free):
            left = cover[:, free] & ~covered[:, None]
            sharing = left.sum(axis=1)
            alone = left & (sharing == 1)[:, None]
            up = plus @ left
            useless = up - minus @ alone <= tol
            if useless.any():
                free = free[~useless]
                continue
            sure = plus @ alone - minus @ left > tol
            if not sure.any():
                break
            covered = covered | left[:, sure].any(axis=1)
            chosen, free = chosen + free[sure].tolist(), free[~sure]
        value = float(gain[covered].sum())
        if len(free) == 0:
            chosen = sorted(chosen)
            if value > best + tol or (value >= best - tol and (len(chosen), chosen) < (len(members), members)):
                best, members = value, chosen
            continue
        # each column pays at least its share of the rows it has in common with others
        share = (minus / np.maximum(sharing, 1)) @ left
        worth = np.maximum(1.0 - share / up, 0.0)
        bound = value + float(plus @ (left * worth).max(axis=1))
        if bound < best - tol or (bound <= best + tol and len(chosen) >= len(members) > 0):
            continue
        pick = int(np.argmax(up))
        rest = np.delete(free, pick)
        stack.append((covered, rest, chosen))
        stack.append((covered | left[:, pick], rest, chosen + [int(free[pick])]))
    return members


def best_subset(w, in_a, cover, ids):
    """Subset S of the polygons maximising IoU(A, ∪S); ties -> fewer members,
    then the lexicographically smaller sorted id list.

    The ratio is maximised by Dinkelbach iteration: at a given ratio every
    cluster of overlapping polygons is settled on its own, for any number of
    polygons. Returns (member indices in id order, iou).
    """
    if len(ids) == 0:
        return [], 0.0
    order = np.array(sorted(range(len(ids)), key=lambda i: ids[i]))
    # cells covered by the same polygons count as one; of equal polygons the first can stand for all
    cells, at = np.unique(np.column_stack([in_a, cover[:, order]]), axis=0, return_inverse=True)
    area = np.bincount(at.ravel(), w, minlength=len(cells))
    inside, cover = cells[:, 0], cells[:, 1:]
    _, distinct = np.unique(cover, axis=1, return_index=True)
    distinct = np.sort(distinct)
    cover = cover[:, distinct]
    total, whole = float(area.sum()), float(area[inside].sum())
    groups = [(g, cover[:, g].any(axis=1)) for g in _clusters(cover)]
    ratio, members = 0.0, []
    while True:
        gain = np.where(inside, area, -ratio * area)
        found = sorted(int(g[i]) for g, rows in groups for i in _best_columns(cover[np.ix_(rows, g)], gain[rows], 1e-12 * total))
        hit = cover[:, found].any(axis=1)
        union = float(area[inside | hit].sum())
        reached = float(area[inside & hit].sum()) / union if union > 0 else 0.0
        members = found or members
        if reached <= ratio + 1e-14:
            break
        ratio = reached
    return [int(order[distinct[i]]) for i in members or [0]], max(ratio, reached)


# with up to so many polygons every subset is tried
FEW = 5


def _best_of_few(areas: np.ndarray, n: int):
    """``best_subset`` for many targets with ``n`` polygons each, trying every subset.

    ``areas`` has a row per target and a column per set of owners: bit 0 is the
    target, bit i + 1 polygon i (in id order). Returns (subsets, number of the
    best one per target, iou, shared area).
    """
    # fewer members first, then by id: the first of equally good ones wins
    subsets = [s for k in range(1, n + 1) for s in combinations(range(n), k)]
    owners = np.arange(2 << n)
    hit = np.array([(owners & sum(2 << i for i in s)) != 0 for s in subsets])
    target = (owners & 1) == 1
    inter, outside = areas @ (hit & target).T, areas @ (hit & ~target).T
    whole = areas[:, target].sum(axis=1, keepdims=True)
    iou = inter / np.maximum(whole + outside, np.finfo(float).tiny)
    ratio = iou.max(axis=1, keepdims=True)
    gain = inter - ratio * outside
    best = np.argmax(gain >= gain.max(axis=1, keepdims=True) - 1e-12 * areas.sum(axis=1, keepdims=True), axis=1)
    return subsets, best, ratio[:, 0], inter[np.arange(len(areas)), best]


def best_subsets(targets: list, members: list, ids: list):
    """``best_subset`` for many targets, all as WKB: per target (indices of the
    chosen polygons, iou, area shared with them, area of the target). ``ids`` are
    sorted within a target."""
    out = [None] * len(targets)
    sizes = np.array([len(m) for m in members], dtype=np.int64)
    for n in np.unique(sizes):
        rows = np.flatnonzero(sizes == n)
        if not 0 < n <= FEW:
            for r in rows:
                w, in_a, cover = coverage(wkb.parse(targets[r]), [wkb.parse(m) for m in members[r]])
                chosen, iou = best_subset(w, in_a, cover, ids[r])
                out[r] = chosen, iou, float(w[in_a & cover[:, chosen].any(axis=1)].sum()), float(w[in_a].sum())
            continue
        geoms = [g for r in rows for g in (targets[r], *members[r])]
        place = np.arange(len(geoms))
        at, area, owners = covered_cells(geoms, place // (n + 1), place % (n + 1))
        areas = np.bincount(at * (2 << n) + owners, area, minlength=len(rows) * (2 << n)).reshape(len(rows), -1)
        subsets, best, iou, shared = _best_of_few(areas, int(n))
        whole = areas[:, 1::2].sum(axis=1)
        for k, r in enumerate(rows):
            out[r] = list(subsets[best[k]]), float(iou[k]), float(shared[k]), float(whole[k])
    return out


def _segments(geoms: list):
    """Edges (x1, y1, x2, y2) of many WKB polygons one after another, with the polygon of each."""
    b = wkb.Batch(geoms)
    edge = b.ring_len[b.v_ring] > 1
    return np.hstack([b.coords, b.coords[b.following()]])[edge], b.v_row[edge]


def _first_inside(first: np.ndarray, s: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Per pair, whether a ray from the point ``first`` meets an odd number of the edges ``s`` of its ``row``."""
    x, y = first[row].T
    x1, y1, x2, y2 = s.T
    with np.errstate(divide="ignore", invalid="ignore"):
        hits = ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    return np.bincount(row, hits, minlength=len(first)) % 2 == 1


def within_distance_batch(a_geoms: list, b_geoms: list, tol: float) -> np.ndarray:
    """``within_distance`` for many pairs of WKB polygons at once.

    For polygons whose outlines do not cross, the smallest distance between
    two segments is reached at an endpoint of one of them, so the minimum
    vertex-to-segment distance decides. Only segments whose boxes come within
    ``tol`` can be that near or cross. Pairs without any such segments are
    tested for one polygon inside the other.
    """
    n = len(a_geoms)
    near = np.zeros(n, dtype=bool)
    (a, row_a), (b, row_b) = _segments(a_geoms), _segments(b_geoms)
    n_a, n_b = np.bincount(row_a, minlength=n), np.bincount(row_b, minlength=n)
    both = (n_a > 0) & (n_b > 0)
    a, b, row_a, row_b = a[both[row_a]], b[both[row_b]], row_a[both[row_a]], row_b[both[row_b]]
    if len(a) == 0:
        return near
    n_a, n_b = np.where(both, n_a, 0), np.where(both, n_b, 0)
    start_a, start_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    origin = np.zeros((n, 4))
    origin[both] = np.tile(a[start_a[both], :2], 2)
    a, b = a - origin[row_a], b - origin[row_b]

    # a little wider than the tolerance, for rounding
    pad = tol + 1e-6
    a_lo, a_hi, b_lo, b_hi = (f(s[:, :2], s[:, 2:]).T for s in (a, b) for f in (np.minimum, np.maximum))
    (ax_lo, ay_lo), (ax_hi, ay_hi) = a_lo - pad, a_hi + pad

    def distance(p, s, d):
        dd = np.sum(d * d, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(dd > 0, np.sum((p - s) * d, axis=1) / dd, 0.0)
        c = s + np.clip(t, 0.0, 1.0)[:, None] * d
        return np.hypot(p[:, 0] - c[:, 0], p[:, 1] - c[:, 1])

    for part in _blocks(n_b[row_a]):
        i, j = _spread(start_b[row_a[part]], n_b[row_a[part]])
        i = i + part.start
        meet = (ax_lo[i] <= b_hi[0][j]) & (b_lo[0][j] <= ax_hi[i]) & (ay_lo[i] <= b_hi[1][j]) & (b_lo[1][j] <= ay_hi[i])
        i, j = i[meet], j[meet]
        p, q = a[i, :2], b[j, :2]
        r, s = a[i, 2:] - p, b[j, 2:] - q
        den, qp = r[:, 0] * s[:, 1] - r[:, 1] * s[:, 0], q - p
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (qp[:, 0] * s[:, 1] - qp[:, 1] * s[:, 0]) / den
            u = (qp[:, 0] * r[:, 1] - qp[:, 1] * r[:, 0]) / den
            cross = (den != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        near[row_a[i[cross | (distance(p, q, s) <= tol) | (distance(q, p, r) <= tol)]]] = True

    first_a, first_b = np.zeros((n, 2)), np.zeros((n, 2))
    first_a[both], first_b[both] = a[start_a[both], :2], b[start_b[both], :2]
    far_a, far_b = ~near[row_a], ~near[row_b]
    return near | _first_inside(first_a, b[far_b], row_b[far_b]) | _first_inside(first_b, a[far_a], row_a[far_a])


def _farthest(p: np.ndarray, n_p: np.ndarray, q: np.ndarray, n_q: np.ndarray, at_once: int) -> np.ndarray:
    """Per pair, the largest distance of a vertex of its outline in ``p`` to its
    closed outline in ``q``; both hold the outlines of all pairs one after another."""
    first = np.cumsum(n_q) - n_q
    nxt = np.arange(len(q)) + 1
    nxt[first + n_q - 1] = first
    d = q[nxt] - q
    dd = np.sum(d * d, axis=1)
    pair = np.repeat(np.arange(len(n_p)), n_p)
    nearest = []
    for part in _blocks(n_q[pair], at_once):
        size = n_q[pair[part]]
        i, s = _spread(first[pair[part]], size)
        a = p[part][i] - q[s]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(dd[s] > 0, np.sum(a * d[s], axis=1) / dd[s], 0.0)
        off = a - np.clip(t, 0.0, 1.0)[:, None] * d[s]
        nearest.append(np.minimum.reduceat(np.hypot(off[:, 0], off[:, 1]), np.cumsum(size) - size))
    return np.maximum.reduceat(np.concatenate(nearest), np.cumsum(n_p) - n_p)


def hausdorff_batch(a_rings: list, b_rings: list, at_once: int = 1_000_000) -> np.ndarray:
    """``hausdorff`` for many pairs of outlines; NaN where one is missing.
    ``at_once`` bounds the vertex-segment combinations held in memory."""
    out = np.full(len(a_rings), np.nan)
    rows = [k for k, (a, b) in enumerate(zip(a_rings, b_rings)) if a is not None and b is not None and len(a) > 1 and len(b) > 1]
    if rows:
        n_a, n_b = (np.array([len(rings[k]) for k in rows]) for rings in (a_rings, b_rings))
        a, b = (np.concatenate([rings[k] for k in rows]) for rings in (a_rings, b_rings))
        origin = a[np.cumsum(n_a) - n_a]
        a, b = a - np.repeat(origin, n_a, axis=0), b - np.repeat(origin, n_b, axis=0)
        out[rows] = np.maximum(_farthest(a, n_a, b, n_b, at_once), _farthest(b, n_b, a, n_a, at_once))
    return out
