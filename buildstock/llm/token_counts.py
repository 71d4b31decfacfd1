"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in batches of about ``BATCH_BYTES`` and only the counts
leave the function. Texts longer than ``LONG`` bytes are cut in front of a
space that follows another character: no piece spans that place and the model
puts a space in front of every text itself, so the counts add up exactly.

Null and empty texts have no tokens. Repeated rows and ids are counted each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
LONG = 1 << 14
_CUT = re.compile(r"(?<=[^ ▁]) (?=[^ ])")


def parts(text: str, size: int = LONG) -> list[str]:
    """``text`` in parts of at least ``size`` characters that encode
    independently; the space at each cut is left out."""
    out, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        out.append(text[start : cut.start()])
        start = cut.end()
    return [*out, text[start:]]


def count_batch(encoder: sentencepiece.SentencePieceProcessor, texts: list[str]) -> np.ndarray:
    cut = [parts(t) for t in texts]
    lengths = np.array([len(x) for x in encoder.encode([p for own in cut for p in own], num_threads=1)], dtype=np.int64)
    return np.add.reduceat(lengths, np.cumsum([0] + [len(own) for own in cut[:-1]])) if cut else lengths


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens, over_limit. The model file
    is read here and sent to the executors."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            sizes = np.cumsum(batch.column("n_bytes").to_numpy())
            row = 0
            while row < len(texts):
                done = sizes[row - 1] if row else 0
                stop = max(row + 1, int(np.searchsorted(sizes, done + BATCH_BYTES, side="right")))
                counts = count_batch(encoder, texts.slice(row, stop - row).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, stop - row), batch.column("n_bytes").slice(row, stop - row), pa.array(counts)],
                    ["doc_id", "n_bytes", "n_tokens"])
                row = stop

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
