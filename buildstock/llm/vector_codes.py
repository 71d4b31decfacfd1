"""Short codes for vectors: product quantisation with exact integer k-means.

Each vector is cut into ``PARTS`` equal parts, and each part is replaced by the
index of the nearest entry of that position's codebook. Components count as
``floor(1024 * x)``, so all sums, means and distances are exact and the codes
don't depend on how rows are spread over tasks.

Assignment uses adaptive distance bounds. A part keeps the numbers of its
``b`` closest entries in order, a lower bound of the distance to each, and one
outer bound for all other entries. When entries move, the bounds fall by the
distance moved, and only entries whose bound doesn't exceed the distance to the
present one are measured again; parts whose outer bound fails are compared with
the whole codebook. Bounds are whole numbers rounded down, so a comparison that
they decide is decided rightly. ``b`` shrinks to what nearly all parts needed
in the last round. The lists are stored with the vectors after each round.

Dropped: null vectors and those with null or non-finite components, and vectors
of another length than the first one kept. Components of millions, for which
distances would no longer be exact, end the job. Rows that repeat an id or a vector
each get their code. Ties go to the entry with the lower index. Fewer vectors
than ``ENTRIES`` give a shorter codebook; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.llm.tables import look_up, store

PARTS, ENTRIES = 4, 256
# closest entries remembered per part: at first, and at least
NEAREST, FEWEST = 16, 4
# parts compared with a whole codebook at a time
CHUNK = 4096


def whole_components(vector: Column) -> Column:
    """``floor(1024 * x)`` of each component; null if a component isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 1024).cast("long")))


def _floor_root(squares: np.ndarray) -> np.ndarray:
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return root - (root * root > squares)


def _beyond(bound: np.ndarray, square: np.ndarray) -> np.ndarray:
    """Whether a lower bound proves a distance greater than the root of ``square``."""
    return (bound > 0) & (bound * bound > square)


def _ranked(x: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` nearest entries of each row in order, their squared
    distances, and a lower bound of the distance to all others."""
    near, squares, outer = [], [], []
    entries = len(book)
    for k in range(0, len(x), CHUNK):
        own = x[k : k + CHUNK].astype(np.float64)
        # whole numbers below 2**53: the products are exact
        all_squares = (own**2).sum(1)[:, None] - 2 * own @ book.T.astype(np.float64) + (book.astype(np.float64) ** 2).sum(1)
        order = all_squares.astype(np.int64) * entries + np.arange(entries)
        if keep < entries:
            order = np.partition(order, keep, axis=1)[:, : keep + 1]
        order.sort(axis=1)
        near.append(order[:, :keep] % entries)
        squares.append(order[:, :keep] // entries)
        outer.append(_floor_root(order[:, keep] // entries) if keep < entries else np.full(len(own), np.iinfo(np.int32).max))
    return np.concatenate(near), np.concatenate(squares), np.concatenate(outer)


def assign(x: np.ndarray, book: np.ndarray, keep: int, moved: np.ndarray | None = None,
           near: np.ndarray | None = None, lower: np.ndarray | None = None, outer: np.ndarray | None = None):
    """Nearest entries of the parts in the rows of ``x``.

    Without bounds of an earlier round every part is compared with the whole
    codebook. Returns near, lower, outer, the squared distance to the nearest
    entry, and how many entries of its list each part needed.
    """
    keep = min(keep, len(book))
    if near is None:
        near, squares, outer = _ranked(x, book, keep)
        return near, _floor_root(squares), outer, squares[:, 0], np.full(len(x), keep)
    outer = np.minimum(outer, lower[:, keep:].min(axis=1, initial=np.iinfo(np.int32).max))
    near, lower = near[:, :keep].copy(), lower[:, :keep] - moved[near[:, :keep]]
    outer = outer - moved.max()
    # what bounds an entry's followers from below bounds it too once they are in order
    lower = np.minimum(np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1], outer[:, None])
    squares = np.full(near.shape, np.iinfo(np.int64).max)
    squares[:, 0] = ((x - book[near[:, 0]]) ** 2).sum(1)
    needed = 1 + (~_beyond(lower[:, 1:], squares[:, :1])).sum(1)
    for k in range(1, keep):
        rows = np.flatnonzero(needed > k)
        squares[rows, k] = ((x[rows] - book[near[rows, k]]) ** 2).sum(1)
    measured = np.arange(keep) < needed[:, None]
    lower = np.where(measured, _floor_root(np.where(measured, squares, 0)), lower)
    rows = np.flatnonzero(needed > 1)
    order = np.lexsort((near[rows], squares[rows]), axis=1)
    # entries not measured have equal squares: they keep their order behind the others
    order = np.where(np.arange(keep) < needed[rows, None], order, np.arange(keep))
    for values in (near, lower, squares):
        values[rows] = np.take_along_axis(values[rows], order, axis=1)
    lost = np.flatnonzero(~_beyond(outer, squares[:, 0]))
    if len(lost):
        near[lost], found, outer[lost] = _ranked(x[lost], book, keep)
        lower[lost], squares[lost, 0], needed[lost] = _floor_root(found), found[:, 0], keep
    return near, lower, outer, squares[:, 0], needed


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1]), pa.array(rows.ravel(), kind))


def _assigned(vectors: DataFrame, books: np.ndarray, keep: int, moved: np.ndarray | None) -> DataFrame:
    """``vectors`` with the lists of their parts: near, lower, outer, needed
    and the summed squared distance ``error``."""
    shared = vectors.sparkSession.sparkContext.broadcast((books, moved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x")).reshape(batch.num_rows, PARTS, -1)
            if 4 * x.shape[2] * float(max(np.abs(x).max(), np.abs(books).max())) ** 2 >= 2**53:
                raise ValueError("vector components are too large for exact distances")
            old = [None] * 3 if moved is None else [
                _matrix(batch.column(c)).reshape(batch.num_rows, PARTS, -1) for c in ("near", "lower", "outer")]
            found = []
            for p in range(PARTS):
                near, lower, outer = (None if o is None else o[:, p] for o in old)
                found.append(assign(x[:, p], books[p], keep, None if moved is None else moved[p],
                                    near, lower, None if outer is None else outer[:, 0]))
            near, lower, outer, squares, needed = (np.stack(f, axis=1).reshape(batch.num_rows, -1) for f in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), _lists(x.reshape(batch.num_rows, -1), pa.int32()), _lists(near, pa.int16()), _lists(lower, pa.int32()), _lists(outer, pa.int32()),
                 _lists(needed, pa.int16()), pa.array(squares.sum(axis=1))],
                ["row", "x", "near", "lower", "outer", "needed", "error"])

    return vectors.mapInArrow(run, f"{vectors.select('row')._jdf.schema().toDDL()}, x array<int>, near array<short>, lower array<int>, outer array<int>, "
                                   "needed array<short>, error long")


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of its parts; unused ones stay."""
    entries, width = books.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((PARTS, entries, width), np.int64), np.zeros((PARTS, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x")).reshape(batch.num_rows, PARTS, width)
                codes = _matrix(batch.column("near")).reshape(batch.num_rows, PARTS, -1)[:, :, 0]
                for p in range(PARTS):
                    order = np.argsort(codes[:, p], kind="stable")
                    own, first = np.unique(codes[order, p], return_index=True)
                    sums[p, own] += np.add.reduceat(x[order, p], first)
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), _lists(sums[part, entry], pa.int64())],
            ["part", "entry", "n", "sums"])

    # one row per task and entry; what comes back is as large as the codebooks
    partial = state.select("x", "near").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    out = books.copy()
    for r in partial.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("sums")[k]) for k in range(width))).collect():
        out[r[0], r[1]] = np.array(r[3:], dtype=np.int64) // r[2]
    return out


def encode_vectors(vectors: DataFrame, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, further columns) and the
    codebooks behind them.

    The codebooks start as the parts of the vectors with the smallest ids and
    are refined in ``rounds`` rounds. Returns (row, code, error) and an array of
    shape (parts, entries, components): ``row`` holds all columns but the
    vector, ``code`` two hexadecimal digits per part, and ``error`` is the
    summed squared distance.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]
    rows = vectors.select(F.struct(*others).alias("row"), whole_components(F.col("embedding")).alias("x")).filter("x is not null")
    first = [r["x"] for r in rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "x").limit(ENTRIES).select("x").collect()]
    first = [x for x in first if len(x) == len(first[0])]
    if not first:
        return rows.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    if len(first[0]) % PARTS or not first[0]:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {PARTS} equal parts")
    books = np.array(first, dtype=np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    state, keep, moved = rows.filter(F.size("x") == len(first[0])), NEAREST, None
    for _ in range(rounds):
        state = store(_assigned(state, books, keep, moved), "vector-bounds")
        if moved is not None:
            needed = state.select(F.explode("needed").alias("n")).agg(F.percentile_approx("n", 0.95)).first()[0]
            keep = min(keep, max(FEWEST, needed))
        refined = _moved_books(state, books)
        squares = ((refined - books) ** 2).sum(axis=2)
        moved = _floor_root(squares)
        moved, books = moved + (moved * moved < squares), refined
    done = _assigned(state, books, keep, moved)
    width = F.size("near") / PARTS
    digits = [F.lpad(F.lower(F.hex(F.col("near")[(width * p).cast("int")].cast("long"))), 2, "0") for p in range(PARTS)]
    return done.select("row", F.concat(*digits).alias("code"), "error"), books


def vector_codes(vectors: DataFrame) -> DataFrame:
    """One row per vector kept: vec_id, code, error, label_error (errors summed
    over the rows with the same ``label``, those without one together) and
    codebooks_sha256, the digest of all entries."""
    codes, books = encode_vectors(vectors.select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    label = F.col("row.label")
    codes = store(codes.select(F.col("row.vec_id").alias("vec_id"), "code", "error", label.isNull().alias("unlabelled"),
                               F.coalesce(label.cast("string"), F.lit("")).alias("name")), "vector-codes")
    keys = ["unlabelled", "name"]
    totals = codes.groupBy(keys).agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("members"))
    return look_up(codes, totals, keys, "members").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
