"""Allow or block web addresses by rules and by a model of their spelling.

Rules name a host and a path and hold for the host, its subdomains and every
path that starts with theirs; the longest rule that fits decides. All other
addresses are judged by logistic regression on hashed character n-grams of
host and path, trained on a small table of labelled addresses.

Null addresses and those without ``://`` have an empty host and path, no rule
fits them, and the model judges the empty text. Addresses may have any length.
Rows that repeat an address get the same answer, and a probability of exactly
one half counts as blocked. Labelled rows without address or label are left
out; with labels of one kind only, every address gets that label, and without
any, none is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 15
ROUNDS = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Rule:
    """``address`` is a host and a path, like ``example.org/en/``."""

    address: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.address.partition("/")
        return ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit(slash + rest))


def _hashed(urls: DataFrame) -> DataFrame:
    """``urls`` with hashed runs of ``GRAMS`` characters of host and path, each between marks for its ends."""
    runs = []
    for part, text in (("_host", host_of(F.col("url"))), ("_path", path_of(F.col("url")))):
        urls = urls.withColumn(part, F.split(F.concat(F.lit("^"), text, F.lit("$")), ""))
        for n in GRAMS:
            urls = NGram(n=n, inputCol=part, outputCol=f"{part}_{n}").transform(urls)
            runs.append(F.transform(f"{part}_{n}", lambda run: F.concat(F.lit(part), run)))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features").transform(
        urls.withColumn("_grams", F.concat(*runs)))


def train(labelled: DataFrame) -> LogisticRegressionModel | float:
    """Model of (url, blocked), blocked being 0 or 1; a constant probability
    if the labels don't differ."""
    rows = labelled.select("url", F.col("blocked").cast("double").alias("_label")).dropna()
    kinds = [r[0] for r in rows.select("_label").distinct().collect()]
    if len(kinds) < 2:
        return kinds[0] if kinds else 0.0
    return LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
        maxIter=ROUNDS, regParam=0.003, standardization=False).fit(_hashed(rows))


def judge_urls(pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel | float) -> DataFrame:
    """One row per row of ``pages``: row (its columns), host, path, rule (the
    address of the rule that decided, else null), probability (that the model
    would block it) and verdict."""
    rows = pages.select(F.struct("*").alias("row"), F.col("url"))
    if isinstance(model, LogisticRegressionModel):
        scored = model.transform(_hashed(rows)).withColumn("probability", vector_to_array("_probability")[1])
    else:
        scored = rows.withColumn("probability", F.lit(model))
    placed = scored.select("row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "probability")
    longest = sorted(rules, key=lambda r: len(r.address), reverse=True)
    first = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.address).alias("rule"), F.lit(r.verdict).alias("verdict")))
                         for r in longest), F.lit(None).cast("struct<rule:string,verdict:string>"))
    by_model = F.when(F.col("probability") >= 0.5, "block").otherwise("allow")
    return placed.withColumn("_rule", first).select(
        "row", "host", "path", "_rule.rule", "probability", F.coalesce("_rule.verdict", by_model).alias("verdict"))
