"""Licence notices in documents, by Dice coefficient over word bigrams.

Every line, and every sentence that runs over several lines, is normalised
(lower case, letters and digits only) and compared with the templates. One that
contains all words of a template in order states it, whatever else it says. A Dice coefficient of t needs sets whose sizes
differ by a factor of at most (2 - t) / t, which rules out nearly all
comparisons before any bigram is compared; texts without any of the words that
a match can't do without aren't taken apart at all. Only built-in Spark
functions are used and nothing is shuffled, so notices that stand in many
documents cost no more than others.

Null and empty texts have no lines. Repeated rows are reported each.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FREE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by "
         "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# notices by which texts and files state their licence, and of full licence
# texts and file headers the sentence that tells them from others
TEMPLATES = {
    "all-rights-reserved": ["All rights reserved."],
    "agpl-3.0": [_FREE.format("program", "Affero", "3")],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, "
        "no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:"],
    "bsd-3-clause": [
        "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission."],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0-1.0": ["To the extent possible under law, the author has waived all copyright to this work."],
    "gpl-2.0": [
        "This work is licensed under the GNU General Public License, version 2.", _FREE.format("program", "", "2"),
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure "
        "the software is free for all its users."],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.", _FREE.format("program", "", "3"),
        "The GNU General Public License is a free, copyleft license for software and other kinds of works."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."],
    "lgpl-2.1": [_FREE.format("library", "Lesser", "2.1")],
    "lgpl-3.0": [_FREE.format("library", "Lesser", "3")],
    "mit": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the '
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject "
        "to the following conditions:"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:"],
}
SIMILAR = 0.8
# sentences end at a mark before a capital letter, a quotation or a bracket, and at empty lines
_SENTENCE_END = r"(?<=[.!?:;])\s+(?=[\p{Lu}\"'(\[])|\n\s*\n"


def _bigrams(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _line_bigrams(words: Column) -> Column:
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def _needed(templates: list[list[str]], stretch: float) -> list[str]:
    """Words of which every text similar to a template has at least one: the
    pairs without them are too few for a match."""
    needed: set[str] = set()
    for words in templates:
        pairs = _bigrams(words)
        for word in sorted(set(words), key=lambda w: (w not in needed, -len(w), w)):
            rest = [p for p in pairs if needed.isdisjoint(p.split())]
            if len(rest) * stretch < len(pairs):
                break
            needed.add(word)
    return sorted(needed)


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """(doc_id, licence, similarity, line): each line, and each sentence over
    several lines, with the notices it contains, or else the one it resembles
    most. Such a sentence doesn't repeat what one of its lines states."""
    worded = [(name, re.findall(r"\w+", text.lower())) for name, texts in templates.items() for text in texts]
    known = [(name, f" {' '.join(words)} ", _bigrams(words)) for name, words in worded]
    stretch = (2 - similar) / similar
    fewest, most = min(len(b) for *_, b in known) / stretch, max(len(b) for *_, b in known) * stretch
    telling = docs.filter(F.lower("text").rlike(rf"(?<![a-z0-9_])(?:{'|'.join(_needed([w for _, w in worded], stretch))})"))
    wrapped = F.filter(F.split(F.col("text"), _SENTENCE_END), lambda s: F.contains(F.trim(s), F.lit("\n")))
    lines = telling.select("doc_id", F.explode(F.concat(F.split("text", "\n"), wrapped)).alias("line"))
    # bigrams are distinct, so a line has at least as many words as bigrams; repeated words only add to them
    worded_lines = lines.filter(F.length("line") > 3).withColumn(
        "words", F.filter(F.split(F.lower("line"), r"[^\p{L}\p{N}_]+"), lambda w: w != "")).filter(F.size("words") > fewest)
    # the words of a sentence with its line ends kept, to see what a single line says
    apart = F.regexp_replace(F.regexp_replace(F.lower("line"), r"[^\p{L}\p{N}_\n]+", " "), r" *\n *", " \n ")
    said = worded_lines.withColumns({
        "said": F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")),
        "apart": F.when(F.contains(F.col("line"), F.lit("\n")), F.concat(F.lit(" "), apart, F.lit(" "))).otherwise("")})
    phrases = F.from_json(F.lit(json.dumps([{"licence": name, "phrase": phrase} for name, phrase, _ in known])),
                          "array<struct<licence: string, phrase: string>>")
    stated = said.withColumn("stated", F.filter(phrases, lambda p: F.contains(F.col("said"), p["phrase"])))
    sized = stated.withColumn("bigrams", F.when(F.size("stated") == 0, _line_bigrams(F.col("words"))))
    scores = [
        F.when(F.size("bigrams").between(len(b) / stretch, len(b) * stretch),
               F.struct((2 * F.size(F.array_intersect("bigrams", F.split(F.lit("|".join(b)), "[|]"))) / (F.size("bigrams") + len(b))).alias("similarity"),
                        F.lit(name).alias("licence")))
        for name, _, b in known
    ]
    best = sized.withColumn("best", F.when(F.size("bigrams").between(fewest, most), F.greatest(*scores)))
    own = F.array_distinct(F.filter("stated", lambda p: ~F.contains(F.col("apart"), p["phrase"]))["licence"])
    hits = F.when(F.size("stated") > 0, own).when(F.col("best.similarity") >= similar, F.array("best.licence"))
    return best.select("doc_id", F.explode(hits).alias("licence"), F.coalesce("best.similarity", F.lit(1.0)).alias("similarity"), "line")
