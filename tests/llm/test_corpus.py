"""Corpus operators against brute force, libraries and exact round trips.

The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from buildstock.llm import decontaminate, exact_dedup, html_text, licences, near_dedup, packed_ids, piece_codec, quality, token_counts, toxicity
from buildstock.llm.components import components as components_of
from buildstock.llm.shingles import slices

SCHEMA = "doc_id long, text string, score string, kept string, row string"
VOCABULARY = [a + b for a in "ba ke lo mi nu ra so ti vu ze".split() for b in "n r s l m t".split()]
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Groups of near copies in various distances, exact copies and odd texts."""
    rng, out = random.Random(5), {}
    base = sentence(rng, 120)
    for i in range(90):
        words = list(base)
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
        out[i] = " ".join(words)
    for i in range(90, 130):
        out[i] = " ".join(sentence(rng, rng.randrange(1, 60)))
    out |= {200: None, 201: "", 202: " \n\t", 203: "one", 204: "One", 205: "one two", 206: out[95] + " ", 207: "  " + out[95],
            208: "é🙂 ▁x  y\n\x00 z", 209: "long " * 30_000, 210: "x" * 40_000}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "k", "r") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    lower = {i: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for i, t in texts.items()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in lower.items()}
    sets = {i: {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for i, w in words.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("short_list", [2, 48])
def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch, short_list):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", short_list)
    rows = near_dedup.near_groups(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_keep_one_row_of_a_group(docs, texts, spark):
    again = docs.union(docs.filter("doc_id < 3")).union(spark.createDataFrame([(None, "no id", "s", "k", "r")], SCHEMA))
    kept = near_dedup.drop_near_duplicates(again)
    assert kept.columns == docs.columns
    want = {i for i, (_, c) in components(texts, 5, 80).items() if i == c}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(want)
    assert kept.filter("doc_id is null").count() == 1


def test_exact_duplicates(docs, texts):
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(docs).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    for i, text in plain.items():
        same = [j for j in plain if plain[j] == text]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(same), keep == i)
        assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.count() == len(set(plain.values())) and kept.columns == docs.columns


def test_digest_index_remembers_earlier_batches(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 4)
    index.add(docs.filter("doc_id < 100"))
    later = {r.doc_id: r for r in index.add(docs.filter("doc_id >= 100 or doc_id = 95")).collect()}
    assert later[206].keep_id == 95 and not later[206].kept and later[203].kept
    assert index.rows().count() == index.rows().select("text_sha256").distinct().count()


def test_token_counts_equal_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in token_counts.count_tokens(docs, PIECES).collect():
        n = len(model.encode(texts[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 4096)


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 32])
def test_packing_restores_any_range(width):
    ids = np.random.default_rng(1).integers(0, 2**width, 1001).astype(np.uint32)
    packed = packed_ids.pack(ids, width)
    for start, stop in [(0, 1001), (0, 0), (3, 4), (500, 1000)]:
        assert (packed_ids.unpack(packed, width, start, stop) == ids[start:stop]).all()


def test_packed_ids_equal_the_library(spark, docs, texts, tmp_path):
    path, model, start = str(tmp_path / "packed"), Tokenizer.from_file(WORDS), 0
    packed_ids.write_packed(docs, WORDS, 2, path)
    rows = {r.doc_id: r for r in packed_ids.read_packed(spark.read.parquet(path)).collect()}
    for i in sorted(texts):
        ids = [*model.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_between_letters_and_marks_encode_alone():
    """Made-up texts with marks, combining signs and special strings where words are taken apart."""
    model, odd = Tokenizer.from_file(WORDS), [
        "", "a", "don't,stop. It's≠ x", "á, b?\u0301!é.", "<|endoftext|>,a.<|startoftext|>!", "c(d)e\x1cf", "ΑΣ,ΑΣ. aΣ,b", "a'll.b'"]
    encoder = packed_ids.WordEncoder(model.to_str(), 2)
    for _, data, offsets in [x for _ in range(2) for x in slices(pa.array(odd))]:
        ids, at = packed_ids.encode(encoder, data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [[*e.ids, 2] for e in model.encode_batch(odd, add_special_tokens=False)]


def test_pieces_decode_to_the_same_text(docs):
    out = piece_codec.decode_texts(piece_codec.encode_texts(docs.limit(1000), PIECES), PIECES)
    assert out.filter(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0 and out.count() == docs.count()


def test_common_words_stay_whole():
    """The score of merges keeps English close to the library's own encoding."""
    p, library = piece_codec.load_pieces(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    text = "The government said that the public school would open again in the autumn, because many students had asked for it."
    data = np.frombuffer(text.encode(), np.uint8)
    ids, _ = piece_codec.encode(p, data, np.array([0, len(data)]))
    assert ids.tolist() == library.encode(text)
    assert np.exp(p.score[p.score < 0]).sum() == pytest.approx(1, abs=0.01)


def test_round_trip_equals_both_steps(docs):
    both = {r.doc_id: (r.piece_ids, r.text) for r in piece_codec.round_trip(docs, PIECES, "text").collect()}
    assert both == {r.doc_id: (r.piece_ids, r.text or "") for r in piece_codec.encode_texts(docs, PIECES).collect()}


def test_components_equal_a_plain_search(spark):
    """A long chain, a star, a clique and pairs."""
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(50)] + [(i, j) for i in range(200, 208) for j in range(200, i)]
    links += [(300 + 2 * i, 301 + 2 * i) for i in range(20)] + [(7, 7), (3, 2)]
    rng.shuffle(links)
    found = {r.node: r.component for r in components_of(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = [range(61), range(100, 151), range(200, 208)] + [range(300 + 2 * i, 302 + 2 * i) for i in range(20)]
    assert sorted(found) == sorted(i for g in groups for i in g)
    assert all(len({found[i] for i in g}) == 1 and found[g[0]] in g for g in groups)
    assert components_of(spark.createDataFrame([], "a long, b long")).collect() == []


def test_pieces_have_the_best_score():
    p = piece_codec.load_pieces(PIECES)
    known = {bytes(p.content[a:b]): i for i, (a, b) in enumerate(zip(p.begin[:-1], p.begin[1:])) if b > a and i not in set(p.byte_ids.tolist())}

    def best(data: bytes) -> float:
        top = [0.0] + [-np.inf] * len(data)
        for end in range(1, len(data) + 1):
            top[end] = top[end - 1] + (0 if data[end - 1] & 0xC0 == 0x80 else p.fallback)
            for start in range(max(0, end - 48), end):
                if data[start:end] in known:
                    top[end] = max(top[end], top[start] + p.score[known[data[start:end]]])
        return top[-1]

    for text in ["the quick  brown fox", "Übergrößen, naïve! new line", "aaaaaa", "日本語 text"]:
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = piece_codec.encode(p, data, np.array([0, len(data)]))
        assert b"".join(bytes(p.content[p.begin[i] : p.begin[i + 1]]) for i in ids) == b" " + text.encode()
        assert not set(ids.tolist()) & set(p.byte_ids.tolist())
        assert p.score[ids].sum() == pytest.approx(best(b" " + text.encode()))


def test_page_text_is_the_article():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div id="content"><h1>Head &amp; tail</h1><p>A  first
    paragraph that is long enough to be taken for content, <b>with</b> marks.</p><p>Short.</p><ul><li>item</li></ul></div>
    <aside>More</aside><section class="comments"><p>I like it a lot, and this comment goes on for quite some time.</p></section>
    <form><button>Go</button></form><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == (
        "Head & tail\nA first paragraph that is long enough to be taken for content, with marks.\nShort.\nitem")
    assert html_text.main_text("") == "" and html_text.main_text("<p>") == "" and html_text.main_text("a < b") == "a < b"


def test_page_text_keeps_all_sections_of_an_article():
    parts = [" ".join([f"Sentence {i} of the text goes on for a while."] * n) for i, n in enumerate((4, 12, 4))]
    sections = "".join(f"<section><p>{p}</p></section>" for p in parts)
    menu = "<div><a href=x>Home</a> <a href=y>All pages of this site</a></div>"
    assert html_text.main_text(f"<body>{menu}<article><h1>Title</h1>{sections}</article><div>Imprint</div></body>") == "\n".join(["Title", *parts])
    assert html_text.main_text(f"<body>{menu}<div><h1>Title</h1>{sections}</div><div>Imprint</div></body>") == "\n".join(["Title", *parts])


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar"><article>{}</article></div>', '<div class="elementor-widget">{}</div>', '<div class="widget"><article>{}</article></div>',
    '<form id="page">{}</form>', '<div><p class="promo">Buy now{}</div>', '<div><ul><li class="share">Share<li>{}</ul></div>'])
def test_page_text_is_not_lost_by_names_around_it(around):
    text = "This article goes on for long enough to be taken for the content of the page."
    page = f"<body><nav><a href=x>Home</a></nav>{around.format(f'<p>{text}<p>{text}')}<div class='site-footer'>Imprint</div></body>"
    assert html_text.main_text(page) == f"{text}\n{text}"


def test_headings_keep_telling_ids():
    part = "Some running text about this matter, long enough for an article."
    names = ["cookies", "related", "menu"]
    body = "".join(f'<h2 id="{n}">{n}</h2><p>{part}</p>' for n in names)
    page = f'<body><div id="menu"><a href=x>Home</a></div><article>{body}<div id="related"><a href=y>More</a></div></article></body>'
    assert html_text.main_text(page) == "\n".join(t for n in names for t in (n, part))


def test_deeply_nested_page_is_read_in_little_time():
    start = time.perf_counter()
    text = "Some running text about this matter, long enough for an article."
    for opening in ("", "<p><table>"):
        # the first and last block differ in tags from the equal rest and may fall under the threshold
        assert html_text.main_text(opening + f"<div>{text}" * 20000).count(text) >= 19998
    assert time.perf_counter() - start < 10


def test_licence_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "released under the mit licence, the MIT license"), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public License, version 3."), (6, "the license of the driver was released")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.licence) for r in found.collect()} == {(1, "mit"), (5, "gpl-3.0")}


def test_licences_in_headers_full_texts_and_longer_lines(spark):
    mit = """MIT License\n\nCopyright (c) 2024 Example\n\nPermission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:\n\nThe above copyright notice shall be included."""
    gpl = """# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\nimport os"""
    rows = [(1, mit), (2, gpl), (3, "Copyright (c) 2024 Example Ltd. All rights reserved."), (4, "A tool.\nThis tool is released under\nthe MIT License, see there."),
            (5, "Intro\nReleased under the MIT License.\nMore"), (6, "All rights are reserved for members")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.licence) for r in found.collect()) == [(1, "mit"), (2, "gpl-2.0"), (3, "all-rights-reserved"), (4, "mit"), (5, "mit")]


def test_benchmark_items_are_found_with_other_values(spark):
    items = spark.createDataFrame([(1, "A train with Anna leaves at 9 and covers 120 km before it meets the other train from Bonn at noon")],
                                  "item_id long, text string")
    rows = [(1, "Intro. A train with Anna leaves at 9 and covers 120 km before it meets the other train from Bonn at noon. End"),
            (2, "a train with Peter leaves at 7 and covers 3,500 mi before it meets the other train from Rome at noon"),
            (3, "A train leaves. Anna covers the other side at noon"), (4, None), (5, ""), (None, "A train with Anna leaves at 9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert set(found) == {1, 2} and found[1].changed == 0 and found[2].changed > 0
    assert sorted(str(r.doc_id) for r in decontaminate.drop_contaminated(docs, items).collect()) == ["3", "4", "5", "None"]


def test_one_copy_of_a_benchmark_item_is_enough(spark):
    task = "A train with {} leaves at {} and covers {} km before it meets {} from {} at noon"
    series = "Continue the series 2, 4, 6, 8, 10, 12, 14, 16"
    items = spark.createDataFrame([(1, task.format("Anna", 9, 120, "Otto", "Bonn")), (2, series)], "item_id long, text string")
    copy, other, third = (task.format(*v) for v in (("Anna", 9, 120, "Otto", "Bonn"), ("Peter", 7, 80, "Maria", "Rome"), ("Paul", 5, 60, "Lisa", "Oslo")))
    rows = [(1, f"{copy}. {other}. {third}"), (2, f"Sheet. {series}. End"), (3, "In stock: 3, 5, 9, 11, 17, 20, 21, 40, 41, 50"),
            (4, f"{other.replace('covers', 'then quickly covers')}. {third.replace('covers', 'then quickly covers')}")]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id): r.changed > 0 for r in found.collect()} == {(1, 1): False, (2, 2): False, (4, 1): True}


def test_benchmark_items_are_found_in_lower_case(spark):
    text = "Der Zug mit Anna verlässt um 9 Uhr den Bahnhof Bonn und trifft nach 120 km den Zug mit Otto aus Rom am Hafen von Genua"
    items = spark.createDataFrame([(1, text), (2, text.lower().replace("zug", "bus"))], "item_id long, text string")
    docs = spark.createDataFrame([(1, text.lower()), (2, text.lower().replace("120", "80")), (3, text.replace("Zug", "Bus"))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert {(1, 1), (2, 1), (3, 2)} <= found


@pytest.mark.parametrize("column, score", [("quality", "quality"), ("toxic", "toxicity")])
def test_held_out_accuracy(spark, root_small, column, score):
    docs, labels = (spark.read.parquet(f"{root_small}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = (quality.score_quality(docs, quality.train(docs, labels, ~held)) if score == "quality"
              else toxicity.score_toxicity(docs, labels, ~held))
    table = scored.filter(held).join(labels, "doc_id").toPandas()
    assert ((table["score"] >= 0.5) == table[column]).mean() > 0.93
    assert table["score"].between(0, 1).all()


def test_scores_without_labels(docs, spark):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.train(docs, none, F.lit(True))).filter("score = 0.5").count() == docs.count()
    assert toxicity.score_toxicity(docs, none, F.lit(True)).filter("score = 0").count() == docs.count()


def test_empty_tables(empty, tmp_path, spark):
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0
    assert near_dedup.drop_near_duplicates(empty).count() == 0
    assert token_counts.count_tokens(empty, PIECES).count() == 0
    assert piece_codec.encode_texts(empty, PIECES).count() == 0
    assert licences.find_licences(empty).count() == 0
    assert decontaminate.find_benchmark_items(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    packed_ids.write_packed(empty, WORDS, 2, str(tmp_path / "none"))
    assert packed_ids.read_packed(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_pipeline_keeps_columns_and_drops_leaks(spark, root):
    rows = corpus_pipeline.run(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert rows.columns[-1] in ("text", "piece_ids") and set(docs.columns) < set(rows.columns)
    assert 0 < rows.count() < docs.count()
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    assert decontaminate.find_benchmark_items(rows, benchmark).count() == 0
