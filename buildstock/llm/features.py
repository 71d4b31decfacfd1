"""Dense numeric features of whole texts, computed for a batch at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buildstock.llm.shingles import hashes, mix, slices, spans, windows

_BYTE = np.arange(256)
UPPER = (_BYTE >= 65) & (_BYTE <= 90)
LETTER = UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
SYMBOL = ~(LETTER | DIGIT | SPACE)
PLAIN = np.isin(_BYTE, list(b".,;:'\"-?()"))


def count(marks: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Marks between neighbouring ``cuts``."""
    sums = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[cuts])


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def distinct(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Number of different values of each text."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    keyed = np.sort(mix(values ^ mix(text.astype(np.uint64))))
    fresh = np.ones(len(keyed), dtype=bool)
    fresh[1:] = keyed[1:] != keyed[:-1]
    if fresh.all():
        return np.diff(begin)
    unique, at = np.unique(mix(values ^ mix(text.astype(np.uint64))), return_index=True)
    return np.bincount(text[at], minlength=len(begin) - 1)


def style(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Form of a text: sizes, character classes, repetition."""
    starts, ends, first = spans(data, offsets)
    hashed = hashes(data, starts, ends)
    words, size = np.diff(first), np.diff(offsets)
    again = np.zeros(len(hashed), dtype=bool)
    again[1:] = hashed[1:] == hashed[:-1]
    runs, begin = windows(hashed, first, 3)
    ending, odd = data[ends - 1] if len(ends) else np.zeros(0, np.uint8), SYMBOL & ~PLAIN
    return np.column_stack([
        np.log1p(size), share(size, words), share(count(UPPER[data], offsets), size), share(count(DIGIT[data], offsets), size),
        share(count(odd[data], offsets), size), share(count(PLAIN[data], offsets), size), share(count(data == 10, offsets), words),
        share(count(odd[ending], first), words), share(count(again, first), words),
        share(distinct(hashed, first), words), share(distinct(runs, begin), np.diff(begin)),
    ]).astype(float)


def measured(docs: DataFrame, measure: Callable, name: str = "features") -> DataFrame:
    """(doc_id, features array<double>) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                values = measure(data, offsets)
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(values)), lists], ["doc_id", name])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {name} array<double>")
