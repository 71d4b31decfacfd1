"""Evaluation of attribute predictions against held-out ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildstock import sources
from buildstock.operators import attrs, evaluate
from buildstock.session import scratch_path


def _pairs(df: DataFrame, y: str, p: str, *keys: str) -> DataFrame:
    return df.filter(F.col(y).isNotNull() & F.col(p).isNotNull()).select(*keys, F.col(y).alias("y"), F.col(p).alias("p"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-subtype precision, recall, F1, support and overall accuracy."""
    p = sources.predictions(spark, root).filter(F.col("true_subtype").isNotNull())
    return evaluate.classification_report(p.select(F.col("true_subtype").alias("y"), F.col("pred_subtype").alias("p")))


def _report_sql(y: str, p: str, where: str) -> str:
    return f"""
WITH pairs AS (SELECT {y} AS y, {p} AS p FROM predictions WHERE {where}),
cls AS (SELECT y AS class FROM pairs UNION SELECT p FROM pairs),
c AS (
  SELECT cls.class,
    (SELECT count(*) FROM pairs WHERE y = cls.class) AS support,
    (SELECT count(*) FROM pairs WHERE p = cls.class) AS predicted,
    (SELECT count(*) FROM pairs WHERE y = cls.class AND p = cls.class) AS tp
  FROM cls)
SELECT class, CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall,
       2.0 * tp / (predicted + support) AS f1, support
FROM c
UNION ALL
SELECT 'accuracy', NULL, NULL, count(*) FILTER (WHERE y = p) / count(*), count(*) FROM pairs
"""


CLASSIFICATION_REPORT_SQL = _report_sql("true_subtype", "pred_subtype", "true_subtype IS NOT NULL")


def binary_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Residential vs non-residential precision, recall, F1 and accuracy."""
    p = sources.predictions(spark, root).filter(F.col("true_type").isNotNull())
    return evaluate.classification_report(p.select(F.col("true_type").alias("y"), F.col("pred_type").alias("p")))


BINARY_TYPE_REPORT_SQL = _report_sql("true_type", "pred_type", "true_type IS NOT NULL")


def residential_subtype_report(spark: SparkSession, root: str) -> DataFrame:
    """Report over truly residential buildings; other predicted classes
    count as errors and appear as classes."""
    p = sources.predictions(spark, root).filter(F.col("true_subtype").isin(list(attrs.RESIDENTIAL_SUBTYPES)))
    return evaluate.classification_report(p.select(F.col("true_subtype").alias("y"), F.col("pred_subtype").alias("p")))


RESIDENTIAL_SUBTYPE_REPORT_SQL = _report_sql(
    "true_subtype", "pred_subtype", "true_subtype IN ('detached', 'semi-detached', 'terraced', 'apartment')"
)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R² of predicted height and floors."""
    p = sources.predictions(spark, root)
    parts = [
        evaluate.regression(_pairs(p, f"true_{a}", f"pred_{a}")).select(F.lit(a).alias("attribute"), "*")
        for a in ("height", "floors")
    ]
    return parts[0].unionByName(parts[1])


REGRESSION_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS attribute, count(*) AS n, avg(abs(pred_{a} - true_{a})) AS mae,
      sqrt(avg((pred_{a} - true_{a}) ^ 2)) AS rmse,
      CASE WHEN var_pop(true_{a}) > 0 THEN 1 - sum((pred_{a} - true_{a}) ^ 2) / (var_pop(true_{a}) * count(*)) END AS r2
    FROM predictions WHERE true_{a} IS NOT NULL AND pred_{a} IS NOT NULL"""
    for a in ("height", "floors")
)


def binned_regression_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE and RMSE by range of the true value (right-closed bins)."""
    p = sources.predictions(spark, root)
    parts = []
    for a, bins in (("height", evaluate.HEIGHT_BINS), ("floors", evaluate.FLOOR_BINS)):
        pairs = _pairs(p, f"true_{a}", f"pred_{a}").withColumn("bin", evaluate.value_bin(F.col("y"), bins))
        parts.append(evaluate.regression(pairs, ["bin"]).select(F.lit(a).alias("attribute"), "bin", "n", "mae", "rmse"))
    return parts[0].unionByName(parts[1])


BINNED_REGRESSION_ERRORS_SQL = """
WITH h AS (SELECT 'height' AS attribute,
    CASE WHEN true_height <= 5 THEN '0-5' WHEN true_height <= 10 THEN '5-10' WHEN true_height <= 20 THEN '10-20' ELSE '20+' END AS bin,
    pred_height - true_height AS e FROM predictions WHERE true_height IS NOT NULL AND pred_height IS NOT NULL),
f AS (SELECT 'floors' AS attribute,
    CASE WHEN true_floors <= 3 THEN '0-3' WHEN true_floors <= 6 THEN '3-6' ELSE '6+' END AS bin,
    pred_floors - true_floors AS e FROM predictions WHERE true_floors IS NOT NULL AND pred_floors IS NOT NULL)
SELECT attribute, bin, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (SELECT * FROM h UNION ALL SELECT * FROM f) GROUP BY attribute, bin
"""


def external_height_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and external heights against truth on the same buildings,
    per NUTS2 region and overall ('ALL')."""
    p = sources.predictions(spark, root).filter(
        F.col("true_height").isNotNull() & F.col("pred_height").isNotNull() & F.col("msft_height").isNotNull()
    )
    e1 = F.col("pred_height") - F.col("true_height")
    e2 = F.col("msft_height") - F.col("true_height")
    g = p.rollup("nuts_id").agg(
        F.grouping("nuts_id").alias("_g"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e1)).alias("mae_pred"),
        F.sqrt(F.avg(e1 * e1)).alias("rmse_pred"),
        F.avg(F.abs(e2)).alias("mae_external"),
        F.sqrt(F.avg(e2 * e2)).alias("rmse_external"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("nuts_id")).alias("nuts_id"),
        "n", "mae_pred", "rmse_pred", "mae_external", "rmse_external",
    )


EXTERNAL_HEIGHT_COMPARISON_SQL = """
WITH t AS (SELECT nuts_id, pred_height - true_height AS e1, msft_height - true_height AS e2 FROM predictions
           WHERE true_height IS NOT NULL AND pred_height IS NOT NULL AND msft_height IS NOT NULL)
SELECT CASE WHEN grouping(nuts_id) = 1 THEN 'ALL' ELSE nuts_id END AS nuts_id, count(*) AS n,
  avg(abs(e1)) AS mae_pred, sqrt(avg(e1 * e1)) AS rmse_pred, avg(abs(e2)) AS mae_external, sqrt(avg(e2 * e2)) AS rmse_external
FROM t GROUP BY ROLLUP (nuts_id)
"""


def bootstrap_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95 % interval per building from its ten bootstrap height predictions."""
    mean, lower, upper = evaluate.bootstrap_interval(F.col("height_replicas"))
    return sources.predictions(spark, root).select("building_id", mean.alias("mean"), lower.alias("lower"), upper.alias("upper"))


BOOTSTRAP_INTERVALS_SQL = """
WITH t AS (SELECT building_id, list_filter(height_replicas, lambda x: x IS NOT NULL AND NOT isnan(x)) AS y FROM predictions),
s AS (SELECT building_id, len(y) AS n, list_avg(y) AS mean, list_stddev_samp(y) AS sd FROM t)
SELECT building_id, mean,
  CASE WHEN n >= 2 THEN mean - 2.2621571628 * sd / sqrt(n) END AS lower,
  CASE WHEN n >= 2 THEN mean + 2.2621571628 * sd / sqrt(n) END AS upper
FROM s
"""


def type_confidence_from_subtypes(spark: SparkSession, root: str) -> DataFrame:
    """Binary type and its confidence from summed subtype probabilities."""
    t, conf = evaluate.type_from_probs(F.col("subtype_probs"))
    return sources.predictions(spark, root).select("building_id", t.alias("type"), conf.alias("confidence"))


TYPE_CONFIDENCE_FROM_SUBTYPES_SQL = """
WITH t AS (SELECT building_id, list_sum(subtype_probs[1:4]) AS r, list_sum(subtype_probs[5:9]) AS nr FROM predictions)
SELECT building_id, CASE WHEN r >= nr THEN 'residential' ELSE 'non-residential' END AS type,
       CASE WHEN r >= nr THEN r ELSE nr END AS confidence
FROM t
"""


CLASS_TASKS = {
    "binary_type": ("true_type", "pred_type", None),
    "type": ("true_subtype", "pred_subtype", None),
    "residential_type": ("true_subtype", "pred_subtype", attrs.RESIDENTIAL_SUBTYPES),
}


def evaluation_table(p: DataFrame) -> DataFrame:
    """The per-NUTS2 evaluation table (sample sizes, F1, kappa, MAE, RMSE,
    R²), one row per region."""
    out = p.groupBy("nuts_id").agg(F.count(F.lit(1)).alias("n"))
    for task, (y, pr, subset) in CLASS_TASKS.items():
        sel = p.filter(F.col(y).isNotNull())
        if subset:
            sel = sel.filter(F.col(y).isin(list(subset)))
        a = evaluate.agreement(_pairs(sel, y, pr, "nuts_id"), ["nuts_id"]).select(
            "nuts_id",
            F.col("n").alias(f"n_gt_{task}"),
            F.col("f1_macro").alias(f"f1_macro_{task}"),
            F.col("f1_micro").alias(f"f1_micro_{task}"),
            F.col("kappa").alias(f"kappa_{task}"),
        )
        out = out.join(a, "nuts_id", "left")
    for attr in ("height", "floors"):
        r = evaluate.regression(_pairs(p, f"true_{attr}", f"pred_{attr}", "nuts_id"), ["nuts_id"]).select(
            "nuts_id",
            F.col("n").alias(f"n_gt_{attr}"),
            F.col("mae").alias(f"mae_{attr}"),
            F.col("rmse").alias(f"rmse_{attr}"),
            F.col("r2").alias(f"r2_{attr}"),
        )
        out = out.join(r, "nuts_id", "left")
    m = evaluate.regression(_pairs(p, "true_height", "msft_height", "nuts_id"), ["nuts_id"]).select(
        "nuts_id", F.col("mae").alias("msft_mae_height"), F.col("rmse").alias("msft_rmse_height")
    )
    out = out.join(m, "nuts_id", "left")
    counts = [f"n_gt_{t}" for t in ("binary_type", "type", "residential_type", "height", "floors")]
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts})
    cols = ["nuts_id", "n", *counts]
    for t in CLASS_TASKS:
        cols += [f"f1_macro_{t}", f"f1_micro_{t}", f"kappa_{t}"]
    cols += ["mae_height", "rmse_height", "r2_height", "mae_floors", "rmse_floors", "r2_floors", "msft_mae_height", "msft_rmse_height"]
    return out.select(*cols)


def prediction_evaluation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the per-NUTS2 evaluation table and return it."""
    target = out or scratch_path(spark, "prediction_evaluation")
    evaluation_table(sources.predictions(spark, root)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _agreement_sql(task: str, y: str, p: str, extra: str) -> str:
    return f"""
{task}_pairs AS (SELECT nuts_id, {y} AS y, {p} AS p FROM predictions WHERE {y} IS NOT NULL AND {p} IS NOT NULL {extra}),
{task}_cls AS (
  SELECT nuts_id, class, sum(t) AS support, sum(q) AS predicted, sum(tp) AS tp FROM (
    SELECT nuts_id, y AS class, 1 AS t, 0 AS q, CAST(y = p AS INTEGER) AS tp FROM {task}_pairs
    UNION ALL SELECT nuts_id, p, 0, 1, 0 FROM {task}_pairs) GROUP BY nuts_id, class),
{task} AS (
  SELECT nuts_id, sum(support) AS n_gt_{task}, avg(2.0 * tp / (predicted + support)) AS f1_macro_{task},
    sum(tp) / sum(support) AS f1_micro_{task},
    CASE WHEN sum(support * predicted) / (sum(support) * sum(support)) <> 1 THEN
      (sum(tp) / sum(support) - sum(support * predicted) / (sum(support) * sum(support)))
      / (1 - sum(support * predicted) / (sum(support) * sum(support))) END AS kappa_{task}
  FROM {task}_cls GROUP BY nuts_id)"""


def _regression_sql(name: str, y: str, p: str) -> str:
    return f"""
{name} AS (
  SELECT nuts_id, count(*) AS n, avg(abs({p} - {y})) AS mae, sqrt(avg(({p} - {y}) ^ 2)) AS rmse,
    CASE WHEN var_pop({y}) > 0 THEN 1 - sum(({p} - {y}) ^ 2) / (var_pop({y}) * count(*)) END AS r2
  FROM predictions WHERE {y} IS NOT NULL AND {p} IS NOT NULL GROUP BY nuts_id)"""


PREDICTION_EVALUATION_SQL = (
    "WITH base AS (SELECT nuts_id, count(*) AS n FROM predictions GROUP BY nuts_id),"
    + _agreement_sql("binary_type", "true_type", "pred_type", "")
    + ","
    + _agreement_sql("type", "true_subtype", "pred_subtype", "")
    + ","
    + _agreement_sql(
        "residential_type", "true_subtype", "pred_subtype",
        "AND true_subtype IN ('detached', 'semi-detached', 'terraced', 'apartment')",
    )
    + ","
    + _regression_sql("h", "true_height", "pred_height")
    + ","
    + _regression_sql("f", "true_floors", "pred_floors")
    + ","
    + _regression_sql("m", "true_height", "msft_height")
    + """
SELECT base.nuts_id, base.n,
  coalesce(CAST(binary_type.n_gt_binary_type AS BIGINT), 0) AS n_gt_binary_type,
  coalesce(CAST(type.n_gt_type AS BIGINT), 0) AS n_gt_type,
  coalesce(CAST(residential_type.n_gt_residential_type AS BIGINT), 0) AS n_gt_residential_type,
  coalesce(h.n, 0) AS n_gt_height, coalesce(f.n, 0) AS n_gt_floors,
  f1_macro_binary_type, f1_micro_binary_type, kappa_binary_type,
  f1_macro_type, f1_micro_type, kappa_type,
  f1_macro_residential_type, f1_micro_residential_type, kappa_residential_type,
  h.mae AS mae_height, h.rmse AS rmse_height, h.r2 AS r2_height,
  f.mae AS mae_floors, f.rmse AS rmse_floors, f.r2 AS r2_floors,
  m.mae AS msft_mae_height, m.rmse AS msft_rmse_height
FROM base
LEFT JOIN binary_type USING (nuts_id) LEFT JOIN type USING (nuts_id) LEFT JOIN residential_type USING (nuts_id)
LEFT JOIN h USING (nuts_id) LEFT JOIN f USING (nuts_id) LEFT JOIN m USING (nuts_id)
"""
)
