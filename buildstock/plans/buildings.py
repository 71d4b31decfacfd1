"""Analyst queries over the published building table.

Every job takes ``(spark, root)`` with ``root`` the folder holding the
tables, and returns a DataFrame. Where the result can be stated in SQL, a
``*_SQL`` constant beside the job gives that statement over the same tables
(registered as views under their names); tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buildstock import sources
from buildstock.functions import geometry
from buildstock.operators import attrs, filters, stats
from buildstock.session import scratch_path
from buildstock.sources.schemas import ATTRIBUTES

# Query box used by the envelope filters (EPSG:3035 metres).
QUERY_BOX = (2600000.0, 1400000.0, 2606000.0, 1400200.0)


def tall_buildings_by_region(spark: SparkSession, root: str, prefix: str = "FR", threshold: float = 50.0) -> DataFrame:
    """Buildings taller than ``threshold`` in NUTS2 regions starting with
    ``prefix``: count and mean height per region. The prefix prunes Hive
    partitions when the table is partitioned by nuts_id; both predicates are
    pushed into the Parquet scan."""
    # Filter the stored column so both predicates reach the Parquet scan
    # (a NaN-normalising projection would hide them); NaN never qualifies.
    b = sources.footprints(spark, root, normalise=False)
    h = F.col("height")
    return (
        b.filter(F.col("nuts_id").startswith(prefix) & (h > threshold) & ~F.isnan(h))
        .groupBy("nuts_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("height").alias("mean_height"))
    )


TALL_BUILDINGS_BY_REGION_SQL = """
SELECT nuts_id, count(*) AS n, avg(height) AS mean_height
FROM footprints
WHERE starts_with(nuts_id, 'FR') AND height > 50 AND NOT isnan(height)
GROUP BY nuts_id
"""


def bbox_within(spark: SparkSession, root: str, box=QUERY_BOX) -> DataFrame:
    """Buildings whose envelope lies inside ``box`` (edges count)."""
    return filters.bbox(sources.footprints(spark, root), box, "within").select("id")


def bbox_intersects(spark: SparkSession, root: str, box=QUERY_BOX) -> DataFrame:
    """Buildings whose envelope intersects ``box`` (touching counts)."""
    return filters.bbox(sources.footprints(spark, root), box, "intersects").select("id")


def city_buildings(spark: SparkSession, root: str, city_id: str = "FR10001") -> DataFrame:
    """All buildings of one city (LAU id) with their core attributes."""
    return filters.city(sources.footprints(spark, root), city_id).select("id", "type", "subtype", "height", "floors")


CITY_BUILDINGS_SQL = """
SELECT id, type, subtype, CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
       CASE WHEN isnan(floors) THEN NULL ELSE floors END AS floors
FROM footprints WHERE city_id = 'FR10001'
"""


def region_prefix_buildings(spark: SparkSession, root: str, prefix: str = "DEB3") -> DataFrame:
    """Buildings whose NUTS3 code starts with ``prefix`` (any NUTS level)."""
    return filters.region_prefix(sources.footprints(spark, root), prefix).select("id", "region_id")


REGION_PREFIX_BUILDINGS_SQL = """
SELECT id, region_id FROM footprints WHERE region_id LIKE 'DEB3%'
"""


def authoritative_buildings(spark: SparkSession, root: str, excluded=("osm", "msft")) -> DataFrame:
    """Buildings with a government footprint: source present and not one of
    the crowd-sourced or machine-derived sources."""
    return filters.exclude_sources(sources.footprints(spark, root), excluded).select("id", "geometry_source")


AUTHORITATIVE_BUILDINGS_SQL = """
SELECT id, geometry_source FROM footprints
WHERE geometry_source IS NOT NULL AND geometry_source NOT IN ('osm', 'msft')
"""


def open_license_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Buildings usable under the open database licence."""
    return filters.open_licence(sources.footprints(spark, root)).select("id", "geometry_source")


OPEN_LICENSE_BUILDINGS_SQL = """
SELECT id, geometry_source FROM footprints
WHERE geometry_source IS NULL OR geometry_source NOT IN ('gov-czechia-prague', 'gov-italy-abruzzo')
"""


def attribute_origin(spark: SparkSession, root: str) -> DataFrame:
    """Per building and attribute: ground_truth / merged / estimated /
    missing, and whether the value was inferred from another source."""
    b = sources.footprints(spark, root)
    return attrs.unpivot_attributes(b, {"origin": attrs.origin, "is_inferred": attrs.is_inferred})


ATTRIBUTE_ORIGIN_SQL = " UNION ALL ".join(
    f"""SELECT id, '{a}' AS attribute,
    CASE WHEN {a}_source IS NULL THEN 'missing' WHEN {a}_source = 'estimated' THEN 'estimated'
         WHEN {a}_source = geometry_source THEN 'ground_truth' ELSE 'merged' END AS origin,
    ({a}_source <> geometry_source) AS is_inferred FROM footprints"""
    for a in ATTRIBUTES
)


def confident_type(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Buildings whose type confidence exceeds ``threshold``; a missing
    confidence means ground truth and always passes."""
    b = sources.footprints(spark, root, normalise=False)
    kept = filters.confident(b, "type", threshold)
    return kept.select("id", "type", sources.nan_to_null(F.col("type_confidence")).alias("type_confidence"))


CONFIDENT_TYPE_SQL = """
SELECT id, type, CASE WHEN isnan(type_confidence) THEN NULL ELSE type_confidence END AS type_confidence
FROM footprints
WHERE type_confidence IS NULL OR isnan(type_confidence) OR type_confidence > 0.8
"""


def height_interval_dialects(spark: SparkSession, root: str, width: float = 2.0) -> DataFrame:
    """Narrow-height-interval flag under the pandas, Arrow and SQL readings."""
    b = sources.footprints(spark, root)
    return b.select("id", *[c.alias(k) for k, c in filters.interval_width_flags(width).items()])


HEIGHT_INTERVAL_DIALECTS_SQL = """
WITH t AS (
  SELECT id,
    CASE WHEN isnan(height_confidence_lower) THEN NULL ELSE height_confidence_lower END AS lo,
    CASE WHEN isnan(height_confidence_upper) THEN NULL ELSE height_confidence_upper END AS hi,
    CASE WHEN isnan(height) THEN NULL ELSE height END AS h
  FROM footprints)
SELECT id,
  coalesce(hi - lo, 0) < 2 AS keep_pandas,
  CASE WHEN hi IS NULL THEN true WHEN lo IS NULL THEN false ELSE hi - lo < 2 END AS keep_arrow,
  coalesce(coalesce(hi, h) - coalesce(lo, h) < 2, false) AS keep_sql
FROM t
"""


def fused_attributes(spark: SparkSession, root: str) -> DataFrame:
    """(building, attribute) pairs whose value was fused from several
    source buildings."""
    b = sources.footprints(spark, root)
    u = attrs.unpivot_attributes(b, {"n_sources": lambda a: F.size(F.col(f"{a}_source_ids"))})
    return u.filter(F.col("n_sources") > 1).withColumn("n_sources", F.col("n_sources").cast("int"))


FUSED_ATTRIBUTES_SQL = " UNION ALL ".join(
    f"""SELECT id, '{a}' AS attribute, CAST(len({a}_source_ids) AS INTEGER) AS n_sources
    FROM footprints WHERE len({a}_source_ids) > 1"""
    for a in ATTRIBUTES
)


def scope_selection(spark: SparkSession, root: str, countries=("NL",), regions=("FR11",), cities=("FR10001",)) -> DataFrame:
    """Buildings of a download request naming countries, regions and cities,
    each once with the number of matching scopes."""
    return filters.scopes(sources.footprints(spark, root), countries, regions, cities).select(
        "id", F.col("n_scopes").cast("int")
    )


SCOPE_SELECTION_SQL = """
SELECT id, n_scopes FROM (
  SELECT id,
    CAST(coalesce(left(region_id, 2) IN ('NL'), false) AS INTEGER)
    + CAST(coalesce(starts_with(region_id, 'FR11') OR starts_with(nuts_id, 'FR11'), false) AS INTEGER)
    + CAST(coalesce(city_id IN ('FR10001'), false) AS INTEGER) AS n_scopes
  FROM footprints) WHERE n_scopes > 0
"""


def outlier_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Implausible heights, floor counts and floor heights nulled; years
    clipped to 0..2029; ``flagged`` when any value changed."""
    b = sources.footprints(spark, root)
    h, f = attrs.clean_outliers(F.col("height"), F.col("floors"))
    y = attrs.clip_year(F.col("construction_year"))
    changed = (
        (F.col("height").isNotNull() & h.isNull())
        | (F.col("floors").isNotNull() & f.isNull())
        | (F.col("construction_year") != y)
    )
    return b.select(
        "id",
        h.alias("height_clean"),
        f.alias("floors_clean"),
        y.cast("int").alias("year_clean"),
        F.coalesce(changed, F.lit(False)).alias("flagged"),
    )


OUTLIER_CLEANING_SQL = """
WITH s AS (
  SELECT id,
    CASE WHEN isnan(height) THEN NULL ELSE height END AS h0,
    CASE WHEN isnan(floors) THEN NULL ELSE floors END AS f0,
    construction_year AS y0
  FROM footprints),
t AS (
  SELECT *, CASE WHEN h0 > 350 THEN NULL ELSE h0 END AS h1, CASE WHEN f0 > 100 THEN NULL ELSE f0 END AS f1 FROM s),
u AS (
  SELECT *, (h1 IS NOT NULL AND f1 IS NOT NULL AND f1 > 0 AND h1 / f1 < 1.5) AS low FROM t)
SELECT id,
  CASE WHEN low THEN NULL ELSE h1 END AS height_clean,
  CASE WHEN low THEN NULL ELSE f1 END AS floors_clean,
  CAST(CASE WHEN y0 IS NOT NULL THEN least(greatest(y0, 0), 2029) END AS INTEGER) AS year_clean,
  (h0 IS NOT NULL AND (low OR h1 IS NULL)) OR (f0 IS NOT NULL AND (low OR f1 IS NULL))
    OR coalesce(y0 <> least(greatest(y0, 0), 2029), false) AS flagged
FROM u
"""


def value_classes(spark: SparkSession, root: str) -> DataFrame:
    """Map legend class of each building's height and construction year."""
    b = sources.footprints(spark, root)
    return b.select(
        "id",
        attrs.legend_class(F.col("height"), attrs.HEIGHT_BREAKS).alias("height_class"),
        attrs.legend_class(F.col("construction_year"), attrs.YEAR_BREAKS).alias("year_class"),
    )


def _legend_sql(col: str, breaks) -> str:
    cases = " ".join(f"WHEN v < {b} THEN {i - 1}" for i, b in enumerate(breaks) if 0 < i < len(breaks) - 1)
    return f"CASE WHEN v IS NULL THEN NULL {cases} ELSE {len(breaks) - 2} END".replace("v", col)


VALUE_CLASSES_SQL = f"""
WITH t AS (SELECT id, CASE WHEN isnan(height) THEN NULL ELSE height END AS hv,
                  CAST(construction_year AS DOUBLE) AS yv FROM footprints)
SELECT id, CAST({_legend_sql('hv', attrs.HEIGHT_BREAKS)} AS INTEGER) AS height_class,
       CAST({_legend_sql('yv', attrs.YEAR_BREAKS)} AS INTEGER) AS year_class
FROM t
"""


def type_harmonization(spark: SparkSession, root: str) -> DataFrame:
    """Raw source tag -> harmonised subtype and type; non-buildings dropped."""
    b = sources.footprints(spark, root).select("id", "subtype_raw", "subtype_source", "geometry_source")
    mapping = sources.read(spark, root, "type_mapping")
    h = attrs.harmonize(b, mapping, "subtype_raw", ["subtype_source", "geometry_source"])
    return h.filter(F.col("is_building")).select("id", "subtype_h", "type_h")


TYPE_HARMONIZATION_SQL = """
WITH m AS (
  SELECT source, trim(raw_type) AS raw_type,
         min(subtype) AS subtype,
         arg_min(is_building, struct_pack(n := subtype IS NULL, s := subtype, b := is_building)) AS is_building
  FROM type_mapping GROUP BY 1, 2),
j AS (
  SELECT f.id, m1.subtype AS s1, m1.is_building AS b1, m1.source IS NOT NULL AS hit1,
         m2.subtype AS s2, m2.is_building AS b2, m2.source IS NOT NULL AS hit2
  FROM footprints f
  LEFT JOIN m m1 ON m1.source = f.subtype_source AND m1.raw_type = trim(f.subtype_raw)
  LEFT JOIN m m2 ON m2.source = f.geometry_source AND m2.raw_type = trim(f.subtype_raw)),
k AS (
  SELECT id, coalesce(CASE WHEN hit1 THEN s1 WHEN hit2 THEN s2 END, 'unclassified') AS subtype_h,
         coalesce(CASE WHEN hit1 THEN b1 WHEN hit2 THEN b2 END, true) AS is_b FROM j)
SELECT id, subtype_h,
  CASE WHEN subtype_h IN ('detached', 'semi-detached', 'terraced', 'apartment') THEN 'residential'
       WHEN subtype_h IN ('industrial', 'commercial', 'public', 'agricultural', 'others') THEN 'non-residential' END AS type_h
FROM k WHERE is_b
"""


def region_code_repair(spark: SparkSession, root: str, boundaries_out: str | None = None) -> DataFrame:
    """Buildings with outdated NUTS3 codes repaired. Also writes the admin
    areas whose missing boundary was rebuilt from their children's polygons
    (to ``boundaries_out``, default a fresh folder under the checkpoint dir)."""
    from buildstock.operators import regions

    areas = sources.admin_areas(spark, root)
    rebuilt = regions.rebuild_missing_boundaries(areas)
    rebuilt.write.mode("errorifexists").parquet(boundaries_out or scratch_path(spark, "rebuilt_boundaries"))
    b = sources.footprints(spark, root)
    return b.select("id", attrs.repair_region_code(F.col("region_id")).alias("region_fixed"))


REGION_CODE_REPAIR_SQL = """
SELECT id, CASE region_id WHEN 'DEB33' THEN 'DEB3H' WHEN 'UKD73' THEN 'UKD47' ELSE region_id END AS region_fixed
FROM footprints
"""


def attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage matrix: percent of buildings per attribute by origin."""
    return stats.coverage(sources.footprints(spark, root))


ATTRIBUTE_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS attribute,
      100.0 * count(*) FILTER (WHERE {a}_source = geometry_source AND {a}_source <> 'estimated') / count(*) AS gt_pct,
      100.0 * count(*) FILTER (WHERE {a}_source IS NOT NULL AND {a}_source <> 'estimated'
                               AND ({a}_source <> geometry_source OR geometry_source IS NULL)) / count(*) AS merged_pct,
      100.0 * count(*) FILTER (WHERE {a}_source = 'estimated') / count(*) AS estimated_pct,
      100.0 * count(*) FILTER (WHERE {a}_source IS NOT NULL) / count(*) AS total_pct
    FROM footprints"""
    for a in ATTRIBUTES
)


def source_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of buildings by footprint source type and source dataset."""
    return stats.source_shares(sources.footprints(spark, root))


SOURCE_SHARES_SQL = """
WITH per AS (SELECT geometry_source, split_part(geometry_source, '-', 1) AS source_type, count(*) AS n
             FROM footprints GROUP BY 1, 2)
SELECT geometry_source, source_type, n,
       100.0 * n / sum(n) OVER (PARTITION BY source_type) AS pct_of_type,
       100.0 * n / sum(n) OVER () AS pct_of_all
FROM per
"""


def stats_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Building count, footprint area and mean height at every level:
    all, country, NUTS1, NUTS2, NUTS3, city."""
    b = sources.footprints(spark, root).select(
        "region_id", "city_id", "height", geometry.measures(F.col("geometry")).area.alias("area")
    )
    return stats.rollup(
        b,
        ["height", "area"],
        [F.count(F.lit(1)).alias("n"), F.sum("area").alias("area"), F.avg("height").alias("mean_height")],
    ).select("level", "code", "n", "area", "mean_height")


def block_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Building count, footprint area and largest sequence number per block
    (the id part before the hyphen)."""
    b = sources.footprints(spark, root).select(
        F.split_part("id", F.lit("-"), F.lit(1)).alias("block_id"),
        F.expr("try_cast(substring(id, instr(id, '-') + 1) AS INT)").alias("seq"),
        geometry.measures(F.col("geometry")).area.alias("area"),
    )
    return b.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("n_buildings"), F.sum("area").alias("area"), F.max("seq").alias("max_seq")
    )


def height_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate height quartiles per NUTS2 region: mergeable quantile
    sketches (relative rank error 1/accuracy), aggregated map-side."""
    b = sources.footprints(spark, root).filter(F.col("height").isNotNull())
    q = F.percentile_approx("height", [0.25, 0.5, 0.75], accuracy)
    return b.groupBy("nuts_id").agg(q.alias("_q")).select(
        "nuts_id", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def region_names_page(spark: SparkSession, root: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """Region codes of the building table with names, in code order, one
    page at a time; ``total`` is the number of codes."""
    codes = sources.footprints(spark, root).select(F.col("nuts_id").alias("code")).distinct()
    names = sources.admin_areas(spark, root).select(F.col("area_id").alias("code"), "area_name")
    named = codes.join(names, "code", "left").select(
        "code", F.coalesce("area_name", F.lit("Unknown region")).alias("name")
    )
    # the distinct codes are one per region (a few hundred): a global window is cheap
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return named.withColumn("total", total).orderBy("code").offset(offset).limit(limit)


REGION_NAMES_PAGE_SQL = """
WITH codes AS (SELECT DISTINCT nuts_id AS code FROM footprints)
SELECT c.code, coalesce(a.area_name, 'Unknown region') AS name, (SELECT count(*) FROM codes) AS total
FROM codes c LEFT JOIN admin_areas a ON a.area_id = c.code
ORDER BY c.code LIMIT 50 OFFSET 0
"""


def _with_area(spark: SparkSession, root: str) -> DataFrame:
    return sources.footprints(spark, root).withColumn("area", geometry.measures(F.col("geometry")).area).drop("geometry")


def city_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Published statistics per city (LAU): sources, provenance, types,
    bins and areas. Buildings without a city are left out."""
    return stats.building_statistics(_with_area(spark, root), "city_id")


def region_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The same statistics per NUTS3 region."""
    return stats.building_statistics(_with_area(spark, root), "region_id")


def region_statistics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The statistics of NUTS3 regions, NUTS2, NUTS1 and countries with their
    names and boundaries, for maps. Outdated region codes count for their
    successors, which are those that have a boundary."""
    from buildstock.operators import regions

    b = _with_area(spark, root).withColumn("region_id", attrs.repair_region_code(F.col("region_id")))
    levels = stats.coarser_statistics(stats.building_statistics(b, "region_id"))
    return regions.with_boundaries(levels, sources.admin_areas(spark, root))


TYPE_NOT_ESTIMATED_SQL = """
SELECT id, type, type_source FROM footprints WHERE type_source <> 'estimated'
"""


def type_not_estimated(spark: SparkSession, root: str) -> DataFrame:
    """Buildings whose type was observed or merged, not estimated."""
    return filters.not_estimated(sources.footprints(spark, root), "type").select("id", "type", "type_source")


TYPE_FROM_OWN_SOURCE_SQL = """
SELECT id, type, type_source FROM footprints WHERE type_source = geometry_source
"""


def type_from_own_source(spark: SparkSession, root: str) -> DataFrame:
    """Buildings whose type comes from the same source as their footprint."""
    return filters.from_own_source(sources.footprints(spark, root), "type").select("id", "type", "type_source")


FILLED_TYPE_CONFIDENCE_SQL = """
SELECT id, type, CASE WHEN type_confidence IS NULL OR isnan(type_confidence) THEN 1.0 ELSE type_confidence END AS type_confidence
FROM footprints
"""


def filled_type_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Type confidence of every building, 1.0 where ground truth has none."""
    return sources.footprints(spark, root).select("id", "type", filters.filled_confidence("type").alias("type_confidence"))
