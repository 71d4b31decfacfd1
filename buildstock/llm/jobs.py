"""The operators applied to the tables of a folder: ``job(spark, root)``
reads ``{root}/{table}.parquet`` and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildstock.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    licences,
    near_dedup,
    packed_ids,
    piece_codec,
    quality,
    toxicity,
    vector_codes,
)
from buildstock.llm.tables import read
from buildstock.llm.token_counts import count_tokens
from buildstock.session import scratch_path


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one but for white space."""
    return exact_dedup.exact_groups(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 per cent."""
    return near_dedup.near_groups(read(spark, root, "documents"), words_per_shingle=3, percent=85)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in tokens, and which exceed a 4,096-token context."""
    return count_tokens(read(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as packed token ids and reads position, length and
    checksum of each one back."""
    path = scratch_path(spark, "packed-ids")
    packed_ids.write_packed(read(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), 2, path)
    return packed_ids.read_packed(spark.read.parquet(path))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, the text decoded from them and whether it
    equals the original."""
    model = _tokenizer("piece_bpe_32k.model")
    return piece_codec.round_trip(read(spark, root, "documents").select("doc_id", "text"), model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of training."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality.score_quality(docs, quality.train(docs, read(spark, root, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return html_text.extract_text(read(spark, root, "pages"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_licences(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in documents, re-parameterised ones too."""
    return decontaminate.find_benchmark_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings with their errors."""
    return vector_codes.vector_codes(read(spark, root, "embeddings"))
