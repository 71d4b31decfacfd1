"""A training corpus from raw documents: drop poor texts, exact and near
duplicates and benchmark leaks, then encode what is left.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run``
writes it as Parquet and hands the stored rows to the next one. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildstock.llm import decontaminate, exact_dedup, near_dedup, piece_codec, quality
from buildstock.llm.tables import read, store


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs, quality.train(docs, read(spark, root, "labels"), F.lit(True)), least=0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read(spark, root, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds ``piece_ids``; ``text`` becomes the text decoded from them, so the
    stored corpus is what a model will see."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.round_trip(docs, model, "text")


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
