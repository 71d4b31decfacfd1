"""SentencePiece encoding and decoding with a unigram model.

The pieces of a model file form a double-array trie over their UTF-8 bytes; a
text is split into the pieces with the highest sum of log scores (Viterbi),
and characters without a piece become byte ids. A space stands for the
white-space marker and every text gets one in front, as the models expect.

Two neighbouring bytes that no piece holds side by side are a safe boundary:
the best split never crosses it. Texts are cut there, and each distinct part
of a batch is split once, all parts of similar length together.

Files of merge-based models hold the order of merges instead of log scores.
Merges are learnt from the most frequent pair down, so a piece's log score then
follows from its place by Zipf's law (see ``log_scores``).

Decoding restores every text exactly. Null and empty texts have no ids and
decode to an empty text. Texts of any length are encoded whole; of splits with
the same score, the one found first stays, which is the same in every run. Rows
that repeat a text get the same ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildstock.llm.ragged import gather, starts
from buildstock.llm.shingles import slices

MARKER = "▁"
# below any piece: a character without a piece costs this more than the worst piece
FALLBACK = 10.0
MATRIX_BYTES = 4 << 20
# parts that texts have in common are split once in so many bytes
SHARED_BYTES = 4 << 20
# files mark pieces that no merge makes with a score below this; single
# characters among them stay in use, at the worst usual score
UNUSED = -1e8
# flattens Zipf's law for the very first pieces, as Mandelbrot's form of it does
ZIPF_SHIFT = 10.0


@dataclass
class Pieces:
    """Trie and tables of one model."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id that ends at a trie node, or -1
    score: np.ndarray  # log score by id
    fallback: float
    byte_ids: np.ndarray
    joined: np.ndarray  # joined[a, b]: some piece holds byte a before byte b
    content: np.ndarray  # bytes of all pieces, end to end
    begin: np.ndarray


def _double_array(texts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Child c of node s is node ``base[s] + c`` if ``check`` of it is s."""
    children: dict[bytes, set[int]] = {b"": set()}
    for text in texts:
        for k in range(len(text)):
            children.setdefault(text[:k], set()).add(text[k])
            children.setdefault(text[: k + 1], set())
    size = 4 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used, place, free, wide = bytearray(size), {b"": 0}, 257, 1
    used[0] = 1
    for prefix in sorted(children, key=len):
        node, own = place[prefix], sorted(children[prefix])
        piece[node] = texts.get(prefix, -1)
        if not own:
            continue
        # only children fill the first gap; siblings go behind the last ones placed
        while used[free]:
            free += 1
        at = free - own[0] if len(own) == 1 else wide
        while any(used[at + c] for c in own):
            at += 1
        wide = max(wide, at) if len(own) > 1 else wide
        base[node] = at
        for c in own:
            used[at + c], check[at + c], place[prefix + bytes([c])] = 1, node, at + c
    return base, check, piece


def log_scores(score: np.ndarray) -> np.ndarray:
    """``score`` itself if it holds log scores. Whole numbers that fall with
    every piece are places in the order of merges: a piece's share of a text is
    then taken as inversely proportional to its place."""
    if len(score) < 2 or (score != np.floor(score)).any() or len(np.unique(score)) < len(score) / 2:
        return score
    weight = 1 / (score.max() - score + ZIPF_SHIFT)
    return np.log(weight / weight.sum())


def load_pieces(model_file: str) -> Pieces:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    texts = [b"" if special[i] else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
             else model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
    plain = {t: i for i, t in enumerate(texts) if t and not model.is_byte(i)}
    byte_ids = np.zeros(256, np.int32)
    for i in ids:
        if model.is_byte(i):
            byte_ids[texts[i][0]] = i
    score = np.array([model.get_score(i) for i in ids])
    joined = np.zeros((256, 256), dtype=bool)
    for text in plain:
        joined[list(text[:-1]), list(text[1:])] = True
    usual = [i for i in plain.values() if score[i] > UNUSED]
    score[usual] = log_scores(score[usual])
    least = float(score[usual].min())
    for text, i in plain.items():
        if score[i] <= UNUSED and len(text.decode()) == 1:
            score[i] = least
    return Pieces(*_double_array(plain), score, least - FALLBACK, byte_ids, joined,
                  np.frombuffer(b"".join(texts), np.uint8), starts(np.array([len(t) for t in texts])))


def _split(p: Pieces, block: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best ids of the parts in the rows of ``block``, end to end, and their counts."""
    rows, width = block.shape
    best = np.full((width + 1, rows), -np.inf)
    best[0] = 0
    step, chosen = np.zeros((width + 1, rows), np.int32), np.zeros((width + 1, rows), np.int32)

    def offer(at: int, row: np.ndarray, value: np.ndarray, size: int, ids: np.ndarray) -> None:
        better = value > best[at, row]
        row = row[better]
        best[at, row], step[at, row], chosen[at, row] = value[better], size, ids[better]

    for start in range(width):
        row = np.flatnonzero(lengths > start)
        first = block[row, start]
        # a character pays once: its continuation bytes are free
        offer(start + 1, row, best[start, row] + np.where((first & 0xC0) == 0x80, 0.0, p.fallback), 1, p.byte_ids[first])
        node = np.zeros(len(row), np.int32)
        for end in range(start, width):
            following = p.base[node] + block[row, end]
            live = (p.check[following] == node) & (lengths[row] > end)
            row, node = row[live], following[live]
            if not len(row):
                break
            ids = p.piece[node]
            hit = ids >= 0
            offer(end + 1, row[hit], best[start, row[hit]] + p.score[ids[hit]], end + 1 - start, ids[hit])
    found, at, row = [], lengths.copy(), np.arange(rows)
    while len(row):
        found.append((row, chosen[at[row], row]))
        at[row] -= step[at[row], row]
        row = row[at[row] > 0]
    owner, ids = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    order = np.argsort(owner[::-1], kind="stable")
    return ids[::-1][order], np.bincount(owner, minlength=rows)


def encode(p: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts laid end to end, and where each text's ids start."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    data = np.insert(data, filled, 32)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    cut = np.ones(len(data), dtype=bool)
    cut[1:] = ~p.joined[data[:-1], data[1:]]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin = np.flatnonzero(cut)
    first = np.searchsorted(begin, offsets)
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begin), [None, pa.py_buffer(np.append(begin, len(data))), pa.py_buffer(data)]).dictionary_encode()
    parts = column.dictionary
    at = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1]
    content, lengths = np.frombuffer(parts.buffers()[2], np.uint8), np.diff(at)
    order, done = np.argsort(lengths, kind="stable"), 0
    ids, counts = [], []
    while done < len(order):
        width = 2 * lengths[order[done]]
        stop = min(int(np.searchsorted(lengths[order], width, side="right")), done + max(1, MATRIX_BYTES // int(width) // 16))
        own = order[done:stop]
        block = np.zeros((len(own), lengths[own[-1]]), np.uint8)
        flat, start = gather(content, at, own)
        block[np.repeat(np.arange(len(own)), lengths[own]), np.arange(len(flat)) - np.repeat(start[:-1], lengths[own])] = flat
        found, n = _split(p, block, lengths[own])
        ids.append(found)
        counts.append(n)
        done = stop
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    out, each = gather(np.concatenate(ids), starts(np.concatenate(counts)), place[column.indices.to_numpy()])
    return out, each[first]


def decode(p: Pieces, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts with these ids, and where each text starts."""
    data, each = gather(p.content, p.begin, ids)
    begin = each[at]
    filled = np.diff(begin) > 0
    keep = np.ones(len(data), dtype=bool)
    keep[begin[:-1][filled]] = False
    return data[keep], begin - np.concatenate([[0], np.cumsum(filled)])


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of ids) added or replaced."""
    return _mapped(docs, model_file, {"piece_ids": "array<int>"}, _encoded)


def decode_texts(docs: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``piece_ids`` in ``column``."""
    return _mapped(docs, model_file, {column: "string"}, _decoded)


def round_trip(docs: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """Both steps at once: ``piece_ids`` and, in ``column``, the text decoded
    from them. One Python worker per task does both."""
    return _mapped(docs, model_file, {"piece_ids": "array<int>", column: "string"}, _encoded_and_decoded)


def _id_lists(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32))


def _text_column(p: Pieces, ids: np.ndarray, at: np.ndarray) -> pa.Array:
    data, offsets = decode(p, ids, at)
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _encoded(p: Pieces, batch: pa.RecordBatch) -> Iterator[tuple[int, list[pa.Array]]]:
    for row, data, offsets in slices(batch.column("text"), SHARED_BYTES):
        yield row, [_id_lists(*encode(p, data, offsets))]


def _encoded_and_decoded(p: Pieces, batch: pa.RecordBatch) -> Iterator[tuple[int, list[pa.Array]]]:
    for row, data, offsets in slices(batch.column("text"), SHARED_BYTES):
        ids, at = encode(p, data, offsets)
        yield row, [_id_lists(ids, at), _text_column(p, ids, at)]


def _decoded(p: Pieces, batch: pa.RecordBatch) -> Iterator[tuple[int, list[pa.Array]]]:
    lists = batch.column("piece_ids")
    at = lists.offsets.to_numpy().astype(np.int64)
    yield 0, [_text_column(p, lists.flatten().to_numpy(), at - at[0])]


def _mapped(docs: DataFrame, model_file: str, added: dict[str, str], made) -> DataFrame:
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    # a text column that is replaced is still read
    rest = docs if "text" in added else docs.drop(*added)
    kept = [c for c in rest.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values in made(pieces.value, batch):
                own = batch.slice(row, len(values[0]))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in kept), *values], [*kept, *added])
                # an idle worker would keep this memory from the executor's next stages
                pa.default_memory_pool().release_unused()

    types = [f"{rest.select(f'`{c}`')._jdf.schema().toDDL()}" for c in kept] + [f"`{c}` {kind}" for c, kind in added.items()]
    return rest.mapInArrow(run, ", ".join(types))
