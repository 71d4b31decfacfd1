"""Benchmark items inside documents, also with other numbers, names or units.

Words of both sides are reduced to templates: numbers, units after a number
and capitalised words inside a sentence become typed placeholders. Windows of
``WINDOW`` template words are joined by hash; windows of placeholders only, as
in a series of numbers, keep their words. An item counts as contained when one
copy in the document has enough of its windows and replaces words
consistently: the same original always by the same substitute. Windows with
names are also joined with the names as words, without regard to case.

A bitmap of fixed size, made from the windows of all items, lets each task
drop the document windows that can't match before anything is shuffled; it
only saves work, the join decides.

Null and empty texts contain nothing. Items with fewer than ``WINDOW`` words
are found only where they are the whole text. Rows that share a ``doc_id``
count as one document, those without one are left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildstock.llm.features import DIGIT, LETTER, UPPER
from buildstock.llm.shingles import hashes, joined, slices, spans, windows

WINDOW = 5
COVERED = 0.5
BITS = 1 << 26
UNITS = """mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours hour minutes minute seconds days day weeks week years year
km/h mph w kw kwh v a hz khz mhz ghz kb mb gb tb c f k percent dollars dollar euros euro cents cent usd eur pounds pound meters metres
miles liters litres grams kilograms""".split()
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (101, 102, 103))
_SEPARATES = ~(LETTER | DIGIT)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = spans(data, np.array([0, len(data)]), _SEPARATES)
    return hashes(data, starts, ends)


_UNIT_HASHES = _unit_hashes()


def template_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Window hashes and where each text's windows start; for every window the
    position of its first word, its number of words and whether it is made of
    placeholders only; all word hashes and which are placeholders; the windows
    with names, their hashes with the names as plain words, and which words
    are placeholders then."""
    starts, ends, first = spans(data, offsets, _SEPARATES)
    hashed = hashes(data, starts, ends)
    number = DIGIT[data[starts]]
    follows = np.zeros(len(starts), dtype=bool)
    follows[1:] = starts[1:] - ends[:-1] <= 1
    follows[first[:-1][first[:-1] < len(starts)]] = False
    before = np.append(False, number[:-1]) & follows
    unit = before & np.isin(hashed, _UNIT_HASHES)
    name = follows & UPPER[data[starts]] & (ends - starts > 1) & ~UPPER[data[np.minimum(starts + 1, len(data) - 1)]] if len(data) else number
    typed = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, hashed)))
    # 3.5 and 1,000 are one number
    whole = ~(number & before & (data[np.maximum(starts - 1, 0)] != 32)) if len(data) else number
    kept = np.append(0, np.cumsum(whole))
    first = kept[first]
    typed, hashed, slot = typed[whole], hashed[whole], (number | unit | name)[whole]
    made, begin = windows(typed, first, WINDOW)
    at = np.repeat(first[:-1] - begin[:-1], np.diff(begin)) + np.arange(begin[-1])
    length = np.minimum(np.repeat(np.diff(first), np.diff(begin)), WINDOW)
    slots = np.append(0, np.cumsum(slot))
    bare = slots[at + length] - slots[at] == length
    made[bare] = joined(hashed, at[bare], length[bare], WINDOW)
    value = (number | unit)[whole]
    names = np.append(0, np.cumsum(slot & ~value))
    named = np.flatnonzero(names[at + length] > names[at])
    spelled = joined(np.where(value, typed, hashed), at[named], length[named], WINDOW)
    return made, begin, at, length, bare, hashed, slot, named, spelled, value


def _windows(rows: DataFrame, key: str, bitmap=None) -> DataFrame:
    """(key, part, at, window, slots, bare, n, n_bare): ``part`` tells texts with
    the same key apart, ``at`` is the window's position in its text, ``slots``
    are its replaced words in order, as hashes, none in a ``bare`` window (one
    of placeholders only); the text has ``n`` windows, ``n_bare`` of them bare.
    With ``bitmap``, only windows found in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                made, begin, at, length, bare, hashed, slot, named, spelled, value = template_windows(data, offsets)
                n_bare = np.diff(np.append(0, np.cumsum(bare))[begin])
                # texts in lower case show no names, so windows with names have a second form
                for window, index, replaced, plain in ((made, np.arange(len(made)), slot, bare), (spelled, named, value, np.zeros_like(bare))):
                    if bitmap is not None:
                        place = window % np.uint64(BITS)
                        hit = np.flatnonzero(bitmap.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                        window, index = window[hit], index[hit]
                    text = np.searchsorted(begin, index, side="right") - 1
                    slots = [hashed[a:b][replaced[a:b] & ~c].view(np.int64) for a, b, c in zip(at[index], (at + length)[index], plain[index])]
                    source = pa.array(text + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(source), batch.column("part").take(source), pa.array(index - begin[text]),
                         pa.array(window.view(np.int64)), pa.array(slots, pa.list_(pa.int64())), pa.array(bare[index]),
                         pa.array(np.diff(begin)[text]), pa.array(n_bare[text])],
                        [key, "part", "at", "window", "slots", "bare", "n", "n_bare"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.filter(F.col(key).isNotNull()).select(key, "text", F.xxhash64("text").alias("part")).mapInArrow(
        run, f"{key} {kind}, part long, at long, window long, slots array<long>, bare boolean, n long, n_bare long")


def _bitmap(known: DataFrame) -> np.ndarray:
    """One bit per window hash modulo BITS: at most BITS / 8 bytes whatever the
    number of items."""
    place = F.col("window").bitwiseAND(F.lit(BITS - 1)) + 1
    rows = known.select(place.alias("n")).groupBy(F.bitmap_bucket_number("n").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")).collect()
    out = np.zeros(BITS // 8, np.uint8)
    for r in rows:
        begin = (r["bucket"] - 1) * 4096
        out[begin : begin + 4096] = np.frombuffer(r["bits"], np.uint8)
    return out


def _coverage(found: int, found_bare: int, n: int, n_bare: int) -> float:
    """Share of an item's windows found. Bare windows match only with the same
    values, so they are left out where that share is higher, unless they are
    most of the item."""
    told = n - n_bare
    return max(found / n, (found - found_bare) / told if 2 * told >= n else 0.0)


def best_copy(matches: list, n: int, n_bare: int, covered: float) -> tuple[float, int] | None:
    """Coverage and number of replaced words of the best copy of an item among
    its ``matches`` with one document: (part, position in the document, position
    in the item, bare, words of the item, words of the document).

    A copy keeps the distance between the two positions, but for words put in
    or left out. Matches of similar distance are therefore tested together, and
    the whole document is for copies that are spread further. If a window of
    the item has several matches there, the distance that most matches share
    decides."""
    support = Counter((part, place - at) for part, place, at, *_ in {m[:3]: m for m in matches}.values())
    width = max(1, n // 2)
    copies: dict = defaultdict(dict)
    for part, place, at, bare, original, words in matches:
        distance = place - at
        rank = (support[part, distance], -distance, part)
        # overlapping ranges: distances that differ by half a range share one
        for copy in (None, (part, 0, distance // width), (part, 1, (distance + width // 2) // width)):
            if at not in copies[copy] or rank > copies[copy][at][0]:
                copies[copy][at] = rank, bare, original, words
    best = None
    for copy in copies.values():
        coverage = _coverage(len(copy), sum(bare for _, bare, *_ in copy.values()), n, n_bare)
        if coverage < covered:
            continue
        partners = defaultdict(set)
        for _, _, original, words in copy.values():
            for a, b in zip(original, words):
                partners[a].add(b)
        if 2 * sum(len(p) == 1 for p in partners.values()) >= len(partners):
            changed = sum(p != {a} for a, p in partners.items())
            best = max(best or (0.0, 0), (coverage, -changed))
    return best and (best[0], -best[1])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """(doc_id, item_id, coverage, changed): items contained in a document,
    the share of their windows found and the number of words replaced, both of
    the best copy."""
    known = _windows(benchmark, "item_id").distinct()
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(known))
    known = known.select("item_id", F.col("part").alias("item_part"), F.col("at").alias("item_at"), "window", "bare", "n", "n_bare",
                         F.col("slots").alias("original"))
    met = _windows(docs, "doc_id", bitmap).select("doc_id", "part", "at", "window", "slots").join(known, "window")
    pairs = met.groupBy("doc_id", "item_id", "item_part", "n", "n_bare").agg(
        F.collect_list(F.struct("part", "at", "item_at", "bare", "original", "slots")).alias("matches"))
    found = F.size(F.array_distinct("matches.item_at"))
    told = F.size(F.array_distinct(F.filter("matches", lambda m: ~m["bare"])["item_at"]))
    # no copy can cover more than all matches together
    enough = pairs.filter((found >= F.col("n") * covered) | (told >= (F.col("n") - F.col("n_bare")) * covered))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_copy([tuple(m.values()) for m in matches.as_py()], n.as_py(), n_bare.as_py(), covered)
                    for matches, n, n_bare in zip(batch.column("matches"), batch.column("n"), batch.column("n_bare"))]
            kept = pa.array([i for i, b in enumerate(best) if b], pa.int64())
            coverage, changed = ([b[k] for b in best if b] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(kept), batch.column("item_id").take(kept), pa.array(coverage, pa.float64()),
                 pa.array(changed, pa.int64())], ["doc_id", "item_id", "coverage", "changed"])

    doc, item = (rows.schema[key].dataType.simpleString() for rows, key in ((docs, "doc_id"), (benchmark, "item_id")))
    copies = enough.mapInArrow(run, f"doc_id {doc}, item_id {item}, coverage double, changed long")
    best = F.max(F.struct("coverage", (-F.col("changed")).alias("kept")))
    return copies.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", F.col("b.coverage").alias("coverage"), (-F.col("b.kept")).alias("changed"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    return docs.join(find_benchmark_items(docs, benchmark, covered).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
