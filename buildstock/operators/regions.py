"""Administrative regions: code levels, boundary rebuild, name search.

The boundary table is small and fixed (NUTS 0-3 and cities); operators here
still work column-wise so they run unchanged on a full LAU table.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from buildstock.functions import wkb

MAX_RESULTS = 8
MIN_SCORE = 0.3
SCORE_TIE = 0.01


def code_level(code: Column) -> Column:
    """NUTS level of a code from its length: min(len - 2, 3)."""
    return F.least(F.length(code) - 2, F.lit(3))


@pandas_udf(T.BinaryType())
def _merge_parts(geoms: pd.Series) -> pd.Series:
    out = []
    for arr in geoms:
        parts = []
        for g in arr:
            p = wkb.parse(g)
            if p is None:
                parts = None
                break
            parts.extend(p)
        out.append(wkb.encode(parts) if parts else None)
    return pd.Series(out, dtype=object)


def rebuild_missing_boundaries(areas: DataFrame) -> DataFrame:
    """Areas with a NULL boundary whose children (parent_id = area_id, one
    level deeper) all have one: boundary = multipolygon of the children's
    polygons (ordered by child id). Also returns the children's count and
    summed area so the rebuilt area can be checked against it."""
    from buildstock.functions import geometry

    missing = areas.filter(F.col("geometry").isNull()).select("area_id", "level", "area_name", "parent_id")
    kids = areas.select(
        F.col("parent_id").alias("area_id"),
        F.col("level").alias("child_level"),
        F.col("area_id").alias("child_id"),
        F.col("geometry").alias("child_geometry"),
    )
    grouped = (
        missing.join(kids, "area_id")
        .filter(F.col("child_level") == F.col("level") + 1)
        .withColumn("child_area", geometry.measures(F.col("child_geometry")).area)
        .groupBy("area_id", "level", "area_name", "parent_id")
        .agg(
            F.count(F.lit(1)).alias("n_children"),
            F.count("child_geometry").alias("n_with_geometry"),
            F.sum("child_area").alias("children_area"),
            F.sort_array(F.collect_list(F.struct("child_id", "child_geometry"))).alias("_kids"),
        )
        .filter(F.col("n_children") == F.col("n_with_geometry"))
    )
    rebuilt = grouped.withColumn("geometry", _merge_parts(F.transform("_kids", lambda k: k.child_geometry)))
    return rebuilt.withColumn("area", geometry.measures(F.col("geometry")).area).drop("_kids", "n_with_geometry")


def with_boundaries(statistics: DataFrame, areas: DataFrame) -> DataFrame:
    """Adds area_name and boundary (geometry) of each row's area_id; missing
    boundaries are rebuilt from their parts. Unknown areas keep NULL."""
    rebuilt = rebuild_missing_boundaries(areas).select("area_id", F.col("geometry").alias("_rebuilt"))
    known = areas.select("area_id", F.trim("area_name").alias("area_name"), "geometry").dropDuplicates(["area_id"])
    known = known.join(rebuilt, "area_id", "left").withColumn("geometry", F.coalesce("geometry", "_rebuilt")).drop("_rebuilt")
    return statistics.join(known, "area_id", "left")


def similarity(query: Column, name: Column) -> Column:
    """Fuzzy score of a name for a search text: 1.0 equal, 0.9 prefix, 0.7
    substring, else matching positions / longer length * 0.5. The text is
    trimmed and lower-cased, the name only lower-cased."""
    q = F.lower(F.trim(query))
    s = F.lower(name)
    shortest = F.least(F.length(q), F.length(s))
    positional = F.when(
        shortest > 0,
        F.aggregate(
            F.sequence(F.lit(1), shortest),
            F.lit(0),
            lambda acc, i: acc + F.when(F.substring(q, i, 1) == F.substring(s, i, 1), 1).otherwise(0),
        ),
    ).otherwise(F.lit(0))
    fuzzy = positional / F.greatest(F.length(q), F.length(s)) * 0.5
    return (
        F.when(q == s, 1.0)
        .when(s.startswith(q), 0.9)
        .when(s.contains(q), 0.7)
        .otherwise(fuzzy)
        .cast("double")
    )


def search(names: DataFrame, queries: Sequence[str], limit: int = MAX_RESULTS) -> DataFrame:
    """Best-scoring names for each search text (texts under 2 characters
    give none). Scores closer than 0.01 to their neighbour form one tie
    group, ordered by NUTS level then name. Each text is scored against
    every name as a projection of ``names``; the texts are user input, a
    handful at a time."""
    per_query = [
        names.select(F.lit(q).alias("query"), "area_id", "area_name", similarity(F.lit(q), F.col("area_name")).alias("score"))
        for q in queries
        if len(q) >= 2
    ]
    if not per_query:
        schema = "query string, rank int, area_id string, area_name string, score double"
        return names.sparkSession.createDataFrame([], schema)
    scored = per_query[0]
    for p in per_query[1:]:
        scored = scored.unionByName(p)
    scored = scored.filter(F.col("score") > MIN_SCORE)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "area_id")
    gap = F.lag("score").over(by_score) - F.col("score")
    scored = scored.withColumn("_new", F.coalesce((gap >= SCORE_TIE).cast("int"), F.lit(0)))
    scored = scored.withColumn(
        "_tie_group", F.sum("_new").over(by_score.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    ranked = Window.partitionBy("query").orderBy("_tie_group", code_level(F.col("area_id")), "area_name", "area_id")
    return (
        scored.withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= limit)
        .select("query", F.col("rank").cast("int"), "area_id", "area_name", "score")
    )


def resolve(names: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Free text -> NUTS code: a trailing '[CODE]' wins; else the area whose
    lower-cased name equals the trimmed lower-cased text (smallest id); else
    the best search hit; else NULL."""
    spark = names.sparkSession
    texts = spark.createDataFrame([(t,) for t in inputs], "input string")
    bracket = F.regexp_extract("input", r"\[([A-Z0-9]+)\]$", 1)
    exact = (
        texts.join(names, F.lower(F.trim(texts["input"])) == F.lower(names["area_name"]))
        .groupBy("input")
        .agg(F.min("area_id").alias("exact_id"))
    )
    best = search(names, inputs, limit=1).select(F.col("query").alias("input"), F.col("area_id").alias("fuzzy_id"))
    return (
        texts.join(exact, "input", "left")
        .join(best, "input", "left")
        .select("input", F.coalesce(F.when(bracket != "", bracket), F.col("exact_id"), F.col("fuzzy_id")).alias("area_id"))
    )


def children(areas: DataFrame, selected: str) -> DataFrame:
    """Areas shown when ``selected`` is picked: its direct children (next
    level, capped at 2), every country, and itself; with their role."""
    nuts = areas.filter(F.col("level") <= 3)
    nxt = min(min(len(selected) - 2, 3) + 1, 2)
    is_child = (code_level(F.col("area_id")) == nxt) & F.col("area_id").startswith(selected)
    is_self = F.col("area_id") == selected
    is_country = F.col("level") == 0
    return nuts.filter(is_child | is_self | is_country).select(
        "area_id",
        "area_name",
        F.when(is_self, "selected").when(is_child, "child").otherwise("country").alias("role"),
    )


def suggestion_label(name: Column, code: Column) -> Column:
    """'Name [CODE]' as offered by the region box."""
    return F.concat(name, F.lit(" ["), code, F.lit("]"))


def code_from_label(text: Column) -> Column:
    """CODE of a trailing '[CODE]' (capital letters and digits), else NULL."""
    c = F.regexp_extract(text, r"\[([A-Z0-9]+)\]$", 1)
    return F.when(c != "", c)


def most_specific(hits: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the hit area with the deepest level (ties by area_id)."""
    return hits.groupBy(key).agg(
        F.max_by(F.col("area_id"), F.struct(code_level(F.col("area_id")), F.col("area_id"))).alias("area_id")
    )
