"""Declared schemas of every table the jobs read (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L, _B, _TS, _BOOL = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.BinaryType(),
    T.TimestampType(),
    T.BooleanType(),
)
_IDS = T.ArrayType(_S)

BBOX = T.StructType([T.StructField(n, _D) for n in ("xmin", "ymin", "xmax", "ymax")])

# Attributes that carry their own provenance columns.
ATTRIBUTES = ("type", "subtype", "height", "floors", "construction_year")

FOOTPRINTS = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("region_id", _S),
        T.StructField("city_id", _S),
        T.StructField("type", _S),
        T.StructField("subtype", _S),
        T.StructField("height", _D),
        T.StructField("floors", _D),
        T.StructField("construction_year", _I),
        T.StructField("type_confidence", _D),
        T.StructField("subtype_confidence", _D),
        T.StructField("height_confidence_lower", _D),
        T.StructField("height_confidence_upper", _D),
        T.StructField("floors_confidence_lower", _D),
        T.StructField("floors_confidence_upper", _D),
        T.StructField("construction_year_confidence_lower", _I),
        T.StructField("construction_year_confidence_upper", _I),
        T.StructField("geometry_source", _S),
        T.StructField("type_source", _S),
        T.StructField("subtype_source", _S),
        T.StructField("height_source", _S),
        T.StructField("floors_source", _S),
        T.StructField("construction_year_source", _S),
        T.StructField("geometry_source_id", _S),
        T.StructField("type_source_ids", _IDS),
        T.StructField("subtype_source_ids", _IDS),
        T.StructField("height_source_ids", _IDS),
        T.StructField("floors_source_ids", _IDS),
        T.StructField("construction_year_source_ids", _IDS),
        T.StructField("subtype_raw", _S),
        T.StructField("geometry", _B),
        T.StructField("bbox", BBOX),
        T.StructField("nuts_id", _S),
    ]
)

SOURCE_FOOTPRINTS = T.StructType(
    [
        T.StructField("source", _S),
        T.StructField("source_id", _S),
        T.StructField("nuts_id", _S),
        T.StructField("geometry", _B),
        T.StructField("type_raw", _S),
        T.StructField("height", _D),
        T.StructField("floors", _D),
        T.StructField("year_raw", _S),
        T.StructField("ingested_at", _TS),
    ]
)

MATCH_LABELS = T.StructType(
    [
        T.StructField("left_source_id", _S),
        T.StructField("right_source_id", _S),
        T.StructField("is_match", _I),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("building_id", _S),
        T.StructField("nuts_id", _S),
        T.StructField("true_type", _S),
        T.StructField("pred_type", _S),
        T.StructField("true_subtype", _S),
        T.StructField("pred_subtype", _S),
        T.StructField("subtype_probs", T.ArrayType(_D)),
        T.StructField("true_height", _D),
        T.StructField("pred_height", _D),
        T.StructField("msft_height", _D),
        T.StructField("height_replicas", T.ArrayType(_D)),
        T.StructField("true_floors", _D),
        T.StructField("pred_floors", _D),
    ]
)

ADMIN_AREAS = T.StructType(
    [
        T.StructField("area_id", _S),
        T.StructField("level", _I),
        T.StructField("area_name", _S),
        T.StructField("parent_id", _S),
        T.StructField("geometry", _B),
    ]
)

TYPE_MAPPING = T.StructType(
    [
        T.StructField("source", _S),
        T.StructField("raw_type", _S),
        T.StructField("subtype", _S),
        T.StructField("is_building", _BOOL),
    ]
)

LAKE_OBJECTS = T.StructType(
    [
        T.StructField("key", _S),
        T.StructField("size_bytes", _L),
        T.StructField("last_modified", _TS),
    ]
)

CATALOG_FILES = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("ingested_on", _TS),
        T.StructField("size_in_mb", _D),
        T.StructField("path", _S),
        T.StructField("type", _S),
        T.StructField("info", _S),
        T.StructField("version", _S),
    ]
)

DIR_LISTING = T.StructType(
    [
        T.StructField("path", _S),
        T.StructField("size_bytes", _L),
        T.StructField("modified_at", _TS),
        T.StructField("content", _S),
    ]
)

FILE_DOWNLOADS = T.StructType(
    [
        T.StructField("download_id", _L),
        T.StructField("file_id", _S),
        T.StructField("downloaded_at", _TS),
        T.StructField("is_api", _BOOL),
    ]
)

ACCESS_POSTS = T.StructType(
    [
        T.StructField("post_id", _L),
        T.StructField("received_at", _TS),
        T.StructField("body", _S),
    ]
)

# Body of one object-access notification; only the fields the jobs read.
ACCESS_BODY = T.StructType(
    [
        T.StructField("EventName", _S),
        T.StructField("Key", _S),
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventName", _S),
                        T.StructField("eventTime", _S),
                        T.StructField(
                            "requestParameters",
                            T.StructType([T.StructField("sourceIPAddress", _S)]),
                        ),
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField(
                                        "object",
                                        T.StructType([T.StructField("key", _S), T.StructField("size", _L)]),
                                    )
                                ]
                            ),
                        ),
                        T.StructField("source", T.StructType([T.StructField("userAgent", _S)])),
                    ]
                )
            ),
        ),
    ]
)

TABLES = {
    "footprints": FOOTPRINTS,
    "source_footprints": SOURCE_FOOTPRINTS,
    "match_labels": MATCH_LABELS,
    "predictions": PREDICTIONS,
    "admin_areas": ADMIN_AREAS,
    "type_mapping": TYPE_MAPPING,
    "lake_objects": LAKE_OBJECTS,
    "catalog_files": CATALOG_FILES,
    "dir_listing": DIR_LISTING,
    "file_downloads": FILE_DOWNLOADS,
    "access_posts": ACCESS_POSTS,
}
