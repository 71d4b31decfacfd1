"""Toxicity scores: boosted trees over lexicon, address and spelling features,
calibrated by isotonic regression.

Insults are found as written and in disguise (digits or signs for letters,
``1diot``, ``st*pid``). Further features are insults close to a second-person
word, capitals and punctuation. The trees are fitted on at most ``SAMPLE``
labelled rows; every fourth of them is left out and used for calibration.
The word list is completed from those rows: word beginnings that stand almost
only in toxic texts, which also covers languages without a list.

Null texts count as empty. Without labels of both kinds every score is 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.llm.features import DIGIT, LETTER, SPACE, SYMBOL, UPPER, count, measured, share
from buildstock.llm.quality import labelled
from buildstock.llm.shingles import hashes, spans
from buildstock.llm.tables import store

SAMPLE = 20_000
NEAR = 4
# learnt word beginnings: bytes, fewest toxic texts, least share of toxic texts, how many at most
STEM, STEM_TEXTS, STEM_SHARE, STEMS = 8, 4, 0.8, 5000
# insults in English, German, French and Spanish
INSULTS = """
asshole bastard bitch clown creep cretin cunt disgusting dumb dumbass fool freak fuck fucking garbage idiot idiots imbecile
jerk loser losers lowlife moron morons pathetic pig prick retard scum shit shithead slut stupid trash ugly vermin whore worthless
abschaum arschloch bastard blödmann depp drecksau dumm dummkopf hurensohn idiotin schlampe schwein trottel versager wichser widerlich
abruti bouffon connard connasse crétin débile enculé idiote imbécile merde minable ordure pourriture putain salaud salope stupide
basura cabrón cerdo escoria estúpido gilipollas idiota imbécil inútil mierda patético pendejo perdedor puta tonto zorra
""".split()
ADDRESS = "you your yours u ur you're du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes eres".split()
_DISGUISE = np.arange(256, dtype=np.uint8)
_DISGUISE[list(b"013457@$!")] = list(b"oieastasi")


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = spans(data, np.array([0, len(data)]))
    return np.unique(hashes(data, starts, ends))


_INSULTS = _hash_words(INSULTS + [w[:k] + "*" + w[k + 1 :] for w in INSULTS for k in range(1, len(w))])
_ADDRESS = _hash_words(ADDRESS)


def learn_stems(rows: DataFrame) -> np.ndarray:
    """Hashes of word beginnings typical of toxic texts; copies count once."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    begun = F.array_distinct(F.transform(words, lambda w: F.substring(F.encode(w, "UTF-8"), 1, STEM)))
    found = (rows.dropDuplicates(["text"]).select("label", F.explode(begun).alias("stem")).filter(F.length("stem") > 3)
             .groupBy("stem").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
             .filter((F.col("toxic") >= STEM_TEXTS) & (F.col("toxic") >= F.col("n") * STEM_SHARE))
             .orderBy(F.desc("toxic"), "stem").limit(STEMS).collect())
    data = np.frombuffer(b"".join(bytes(r["stem"]) for r in found), np.uint8)
    ends = np.cumsum([0] + [len(r["stem"]) for r in found])
    return np.unique(hashes(data, ends[:-1], ends[1:]))


def abuse(data: np.ndarray, offsets: np.ndarray, stems: np.ndarray) -> np.ndarray:
    letter = LETTER[data]
    after = np.append(letter[1:], False)
    hidden = (_DISGUISE[data] != data) & after
    read = np.where(hidden, _DISGUISE[data], data)
    read = np.where(LETTER[read] | ((data == 42) & after), read, 32).astype(np.uint8)
    starts, ends, first = spans(read, offsets)
    hashed = hashes(read, starts, ends)
    insult, address = np.isin(hashed, _INSULTS), np.isin(hashed, _ADDRESS)
    signs = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(hidden | ((data == 42) & after), out=signs[1:])
    disguised = insult & (signs[ends] > signs[starts])
    sums = np.zeros(len(address) + 1, dtype=np.int64)
    np.cumsum(address, out=sums[1:])
    at = np.arange(len(address))
    near = insult & (sums[np.minimum(at + NEAR + 1, len(address))] > sums[np.maximum(at - NEAR, 0)])
    words, size = np.diff(first), np.diff(offsets)
    hits = count(insult, first)
    typical = count(np.isin(hashes(read, starts, np.minimum(ends, starts + STEM)), stems), first)
    return np.column_stack([
        np.log1p(typical), share(typical, words),
        np.log1p(hits), share(hits, words), np.log1p(count(near, first)), np.log1p(count(disguised, first)),
        share(count(UPPER[data], offsets), size), share(count(SYMBOL[data], offsets), size),
        share(count(data == 33, offsets), size), share(count(DIGIT[data], offsets), size), share(count(SPACE[data], offsets), size),
    ]).astype(float)


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score) per row of ``docs``, learnt from the ``usable`` rows of
    ``labels`` (doc_id, toxic)."""
    known = store(labelled(docs, labels, "toxic", usable, sample), "labelled-texts")
    calibrating = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(4)) == 0
    stems = learn_stems(known.filter(~calibrating))

    def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return abuse(data, offsets, stems)

    rows = store(measured(known, measure).join(F.broadcast(known.select("doc_id", "label").distinct()), "doc_id").select(
        "doc_id", array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")), "labelled-features")
    everything = measured(docs, measure)
    if rows.filter(~calibrating).agg(F.countDistinct("label")).first()[0] < 2:
        return everything.select("doc_id", F.lit(0.0).alias("score"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(rows.filter(~calibrating))
    raw = F.round(vector_to_array("probability")[1], 3).alias("raw")
    held = trees.transform(rows.filter(calibrating)).select("label", raw)
    scored = trees.transform(everything.withColumn("features", array_to_vector("features"))).select("doc_id", raw)
    if held.isEmpty():
        return scored.withColumnRenamed("raw", "score")
    steps = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(held)
    return steps.transform(scored).select("doc_id", "score")
