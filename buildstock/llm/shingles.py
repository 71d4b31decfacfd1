"""Hashes of words and word windows for whole Arrow batches of texts.

Words are runs of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return); A-Z count as a-z. A word's
hash is a polynomial over its UTF-8 bytes, taken from prefix sums, so a batch
of texts is hashed by a handful of numpy passes instead of a loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# texts are hashed in slices of about this many bytes: eight 8-byte columns of
# working memory per text byte then reuse freed memory instead of fresh pages
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of texts laid end to end in ``data`` (uint8)
    between ``offsets``, and per text the position of its first word (one
    entry more than there are texts). ``space`` marks the separating bytes."""
    inside = ~space[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    edge[cuts] = inside[cuts]
    starts = np.flatnonzero(edge)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each start and end."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and per text the position of its first word."""
    starts, ends, first = spans(data, offsets)
    return hashes(data, starts, ends), first


def joined(hashed: np.ndarray, at: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``length`` words, at most ``size``, from ``at``."""
    out = length.astype(np.uint64)
    for k in range(size):
        live = length > k
        out[live] = mix(out[live] * _BASE + hashed[at[live] + k])
    return out


def windows(hashed: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words inside one text,
    and per text the position of its first window. A text with fewer words
    has one window of all its words; a text without words has none."""
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    at = first[:-1][text] + np.arange(begin[-1]) - begin[:-1][text]
    return joined(hashed, at, np.minimum(counts[text], size), size), begin


def slices(texts: pa.Array, size: int = SLICE_BYTES):
    """Cut a text column into (first row, byte data, offsets) slices of about
    ``size`` bytes; a longer text is one slice. Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
