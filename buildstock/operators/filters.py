"""Row filters over the building table.

Each helper emits predicates Catalyst can push into the Parquet scan
(comparisons, IN, IS NULL, starts-with on stored columns) and keeps the
exact semantics on NULL and NaN, which the published recipes disagree on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildstock.functions import geometry
from buildstock.sources import nan_to_null

# Sources whose footprints carry share-alike or non-commercial licences.
RESTRICTED_LICENCE_SOURCES = ("gov-czechia-prague", "gov-italy-abruzzo")

ENVELOPE = ("xmin", "ymin", "xmax", "ymax")


def _bbox_complete() -> Column:
    return F.col("bbox").isNotNull() & F.col("bbox.xmin").isNotNull() & F.col("bbox.ymin").isNotNull() & F.col(
        "bbox.xmax"
    ).isNotNull() & F.col("bbox.ymax").isNotNull()


def _box_predicate(xmin: Column, ymin: Column, xmax: Column, ymax: Column, box, mode: str) -> Column:
    bx0, by0, bx1, by1 = (F.lit(float(v)) for v in box)
    if mode == "within":
        return (xmin >= bx0) & (xmax <= bx1) & (ymin >= by0) & (ymax <= by1)
    if mode == "intersects":
        return (xmax >= bx0) & (xmin <= bx1) & (ymax >= by0) & (ymin <= by1)
    raise ValueError(f"unknown bbox mode {mode!r}")


def bbox(df: DataFrame, box: Sequence[float], mode: str = "within") -> DataFrame:
    """Keep rows whose envelope is within / intersects ``box`` (xmin, ymin,
    xmax, ymax); edges count. The envelope is the stored ``bbox``; where it
    is NULL or incomplete, the geometry's extremes.

    Stored boxes are tested with predicates pushed into the Parquet scan;
    only rows with an incomplete box decode their geometry.
    """
    b = F.col("bbox")
    stored = df.filter(_bbox_complete() & _box_predicate(b.xmin, b.ymin, b.xmax, b.ymax, box, mode))
    m = F.col("_m")
    decoded = (
        df.filter(~_bbox_complete() | F.col("bbox").isNull())
        .withColumn("_m", geometry.measures(F.col("geometry")))
        .filter(_box_predicate(m.xmin, m.ymin, m.xmax, m.ymax, box, mode))
        .drop("_m")
    )
    return stored.unionByName(decoded)


def with_envelope(df: DataFrame) -> DataFrame:
    """Add xmin..ymax: stored bbox when complete, else geometry extremes."""
    b = F.col("bbox")
    stored = df.filter(_bbox_complete()).withColumns({k: b[k] for k in ENVELOPE})
    m = F.col("_m")
    decoded = (
        df.filter(~_bbox_complete() | F.col("bbox").isNull())
        .withColumn("_m", geometry.measures(F.col("geometry")))
        .withColumns({k: m[k] for k in ENVELOPE})
        .drop("_m")
    )
    return stored.unionByName(decoded)


def region_prefix(df: DataFrame, prefix: str, column: str = "region_id") -> DataFrame:
    """Rows whose code starts with ``prefix`` (case-sensitive). Equivalent
    to ``LIKE 'p%'`` and to ``>= p AND < next(p)``; pushed down as a
    string-prefix filter on row-group statistics."""
    return df.filter(F.col(column).startswith(prefix))


def city(df: DataFrame, city_id: str) -> DataFrame:
    return df.filter(F.col("city_id") == F.lit(city_id))


def exclude_sources(df: DataFrame, sources: Sequence[str], column: str = "geometry_source") -> DataFrame:
    """Keep rows whose source is present and not listed."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(sources)))


def open_licence(df: DataFrame) -> DataFrame:
    """Drop footprints from share-alike / non-commercial sources; NULL kept."""
    c = F.col("geometry_source")
    return df.filter(c.isNull() | ~c.isin(list(RESTRICTED_LICENCE_SOURCES)))


def confident(df: DataFrame, attribute: str, threshold: float) -> DataFrame:
    """Confidence strictly above ``threshold``; missing confidence is ground
    truth (1.0). Written as ``c > t OR c IS NULL OR isnan(c)`` so it pushes
    down, unlike ``COALESCE(c, 1.0) > t``."""
    c = F.col(f"{attribute}_confidence")
    return df.filter((c > threshold) | c.isNull() | F.isnan(c))


def not_estimated(df: DataFrame, attribute: str) -> DataFrame:
    """Rows whose attribute has a source other than a model's estimate."""
    return df.filter(F.col(f"{attribute}_source") != "estimated")


def from_own_source(df: DataFrame, attribute: str) -> DataFrame:
    """Rows whose attribute comes from the source of the footprint itself, so
    was neither merged nor estimated."""
    return df.filter(F.col(f"{attribute}_source") == F.col("geometry_source"))


def filled_confidence(attribute: str) -> Column:
    """Confidence with 1.0 where it is missing, as it is for ground truth."""
    return F.coalesce(nan_to_null(F.col(f"{attribute}_confidence")), F.lit(1.0))


def interval_width_flags(width: float, attribute: str = "height") -> dict[str, Column]:
    """The three published readings of 'interval narrower than width'.

    pandas: (upper - lower) < w, NULL difference counted as 0 (kept);
    arrow:  (upper - lower) < w OR upper IS NULL (false when only lower NULL);
    sql:    COALESCE(upper, v) - COALESCE(lower, v) < w, NULL -> false.
    """
    lo = nan_to_null(F.col(f"{attribute}_confidence_lower"))
    hi = nan_to_null(F.col(f"{attribute}_confidence_upper"))
    v = nan_to_null(F.col(attribute))
    diff = hi - lo
    return {
        "keep_pandas": F.coalesce(diff, F.lit(0.0)) < width,
        "keep_arrow": F.coalesce((diff < width) | hi.isNull(), hi.isNull()),
        "keep_sql": F.coalesce((F.coalesce(hi, v) - F.coalesce(lo, v)) < width, F.lit(False)),
    }


def scopes(df: DataFrame, countries: Sequence[str], regions: Sequence[str], cities: Sequence[str]) -> DataFrame:
    """Buildings named by a download request (countries, region prefixes,
    cities), each once, with the number of scopes that matched it."""
    in_country = F.substring("region_id", 1, 2).isin(list(countries)) if countries else F.lit(False)
    in_region = F.lit(False)
    for r in regions:
        in_region = in_region | F.col("region_id").startswith(r) | F.col("nuts_id").startswith(r)
    in_city = F.col("city_id").isin(list(cities)) if cities else F.lit(False)
    n = sum(F.coalesce(c, F.lit(False)).cast("int") for c in (in_country, in_region, in_city))
    return df.withColumn("n_scopes", n).filter(F.col("n_scopes") > 0)


# Columns most analyses need; everything else (provenance ids, confidences,
# raw tags, geometry) is left in the file.
CORE_COLUMNS = ("id", "region_id", "city_id", "type", "subtype", "height", "floors", "construction_year", "geometry_source")


def core(df: DataFrame, with_geometry: bool = False) -> DataFrame:
    """Core attribute projection; the scan reads only these columns."""
    return df.select(*CORE_COLUMNS, *(("geometry",) if with_geometry else ()))


def without_geometry(df: DataFrame) -> DataFrame:
    """All columns except the WKB geometry."""
    return df.drop("geometry")
