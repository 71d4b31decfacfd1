"""Token ids of a corpus as fixed-width packed blocks.

A dataset of packed ids is a Parquet folder with one row per block:

* ``part``, ``block``: order of the blocks; documents ascend by id over them,
* ``first_id``, ``last_id``: the document ids inside, for skipping blocks,
* ``doc_ids``, ``lengths``: the documents of the block and their token counts,
* ``packed``: all ids of the block, ``width`` bits each, lowest bit first.

Every id has the same width, so id k of a block starts at bit ``k * width``:
``unpack`` reads any range without touching the rest. A block holds whole
documents and ends after ``BLOCK_TOKENS``.

Null and empty texts have only the end id. Rows with a null ``doc_id`` come
first; rows that repeat an id follow each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buildstock.llm.ragged import gather, starts
from buildstock.llm.shingles import slices, spans

BLOCK_TOKENS = 1 << 20
# texts are encoded in slices of about this many bytes, their new words so many at a time
ENCODE_BYTES, ENCODE_WORDS = 4 << 20, 4_000
# a worker remembers so many words at most; beyond, it starts anew
KNOWN_WORDS = 1_000_000
_LETTER, _MARK, _SPACE = (np.isin(np.arange(256), list(x)) for x in (
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!\"#$%&()*+,-./:;=?", b" \t\n\v\f\r"))


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` with ``width`` bits each."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block as unsigned 32-bit integers."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}")[start:stop].astype("<u4")
    first, last = start * width // 8, -(-stop * width // 8)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)[first:last], bitorder="little")
    bits = bits[start * width - first * 8 :][: (stop - start) * width].reshape(-1, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32).astype("<u4")


class WordEncoder:
    """A tokenizer with the ids of the words it has met, end to end; those of
    number 0 are the end id."""

    def __init__(self, source: str, end_id: int):
        self.tokenizer, self.end_id = Tokenizer.from_str(source), end_id
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.begin = {}, np.array([self.end_id], dtype="<u4"), np.array([0, 1])

    def numbers_of(self, words: list[str]) -> np.ndarray:
        """Number of each word; its ids lie between that entry of ``begin`` and the next."""
        if len(self.numbers) + len(words) > KNOWN_WORDS:
            self._forget()
        new, found = [w for w in words if w not in self.numbers], []
        for k in range(0, len(new), ENCODE_WORDS):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(new[k : k + ENCODE_WORDS], add_special_tokens=False)]
        self.numbers.update(zip(new, range(len(self.begin) - 1, len(self.begin) + len(new))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4", sizes.sum())])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def _encoder(source: str, end_id: int) -> WordEncoder:
    """One per worker process, for all its tasks. Those already use all cores:
    threads of the tokenizer would only wait for each other."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(source, end_id)


def encode(encoder: WordEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts laid end to end, each followed by the end id, and where
    each text's ids start. For tokenizers that drop white space and keep
    letters apart from punctuation: every distinct piece between such places
    is encoded once."""
    cut = np.zeros(len(data), dtype=bool)
    cut[spans(data, offsets)[0]] = True
    cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    first = np.searchsorted(np.flatnonzero(cut), offsets)
    solid = ~_SPACE[data]
    flat, sizes = data[solid], np.append(np.flatnonzero(cut[solid]), solid.sum())
    column = pa.LargeStringArray.from_buffers(len(sizes) - 1, pa.py_buffer(sizes), pa.py_buffer(flat)).dictionary_encode()
    codes, words = column.indices.to_numpy(), column.dictionary
    del cut, solid, flat, sizes, column
    numbers = encoder.numbers_of(words.to_pylist())[codes]
    ids, at = gather(encoder.ids, encoder.begin, np.insert(numbers, first[1:], 0))
    return ids, at[first + np.arange(len(first))]


def write_packed(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every text of ``docs`` and write the blocks to ``path``."""
    source = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    width = max(1, int(Tokenizer.from_str(source.value).get_vocab_size() - 1).bit_length(), int(end_id).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = _encoder(source.value, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, data, offsets in slices(batch.column("text"), ENCODE_BYTES):
                ids, at = encode(encoder, data, offsets)
                names = batch.column("doc_id").slice(row, len(at) - 1)
                low = 0
                while low < len(names):
                    high = max(low + 1, int(np.searchsorted(at, at[low] + BLOCK_TOKENS, side="right")) - 1)
                    own = names.slice(low, high - low)
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "width": pa.array([width], pa.int32()),
                        "first_id": own.slice(0, 1), "last_id": own.slice(len(own) - 1, 1),
                        "doc_ids": pa.ListArray.from_arrays([0, len(own)], own),
                        "lengths": pa.array([np.diff(at[low : high + 1])], pa.list_(pa.int64())),
                        "packed": pa.array([pack(ids[at[low] : at[high]], width)], pa.binary())})
                    low, block = high, block + 1
                # an idle worker would keep this memory from the executor's next stages
                del data, offsets, ids, at
                pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, f"part int, block int, width int, first_id {kind}, last_id {kind}, doc_ids array<{kind}>, "
                            "lengths array<long>, packed binary").write.parquet(path)


def read_packed(blocks: DataFrame) -> DataFrame:
    """One row per document of a packed dataset: doc_id, start (ids of all
    documents before it), n_tokens, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers)."""
    # one row per written partition: the offsets of all partitions fit the driver
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"), "block")
    totals = {r["part"]: r["n"] for r in sizes.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    order = sorted(totals)
    before = dict(zip(order, starts(np.array([totals[p] for p in order], dtype=np.int64)).tolist()))
    begun = blocks.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "part int, part_start long")
    within = sizes.withColumn("block_start", F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")).drop("n")
    placed = blocks.join(within, ["part", "block"]).join(F.broadcast(begun), "part").withColumn(
        "at", F.col("part_start") + F.col("block_start")).select("doc_ids", "lengths", "width", "packed", "at")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                names, lengths, width, packed, at = (c[k] for c in batch.columns)
                lengths = lengths.values.to_numpy()
                cuts, packed = starts(lengths), packed.as_buffer()
                sums = [zlib.crc32(unpack(packed, width.as_py(), a, b).tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(cuts[:-1] + at.as_py()), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
