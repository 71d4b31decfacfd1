"""Download telemetry from object-access notifications.

Pipeline: parse bodies -> explode Records -> keep object GETs -> decode key
-> first-seen lock per (ip, key) -> drop short keys -> classify and enrich.

First-seen lock: per (ip, key) in order of (event_time, post_id, position),
a record is kept when no *kept* record of the pair lies less than 60 s
before it; dropped records never extend a lock. Multi-part clients send
many GETs per download, so without this counts inflate tenfold.

The lock is a greedy chain, so it is computed exactly without ever
gathering a pair's history in one task:

1. Per (pair, 60 s bucket) aggregates give, for every record, whether any
   record of the pair lies less than 60 s before it. Records with none
   ("burst starts") are always kept.
2. ``succ(r)`` = first record of the pair at or after ``t(r) + 60 s``.
   It lies in the next bucket (a window over one pair-minute) or, failing
   that, is the first record of a later non-empty bucket (a window over the
   pair's non-empty buckets, whose number is bounded by time, not volume).
   Successors that start a burst are kept already, so only those inside a
   burst remain: few, as most downloads take less than a minute.
3. Kept records are those reachable from burst starts along ``succ``;
   pointer doubling marks them in O(log chain length) joins on record ids,
   each round checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildstock.session import cut_lineage
from buildstock.sources.schemas import ACCESS_BODY

LOCK_SECONDS = 60
GET_EVENT = "ObjectAccessed:Get"
UNKNOWN = "unknown"
# Agent sent on behalf of clients that did not send one.
FORWARD_BROWSER_AGENT = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/124.0 Safari/537.36"

# Access method by user agent, first match wins (lower-cased substrings).
METHOD_RULES = (
    ("Bundle download", ("minio (linux; x86_64) minio-py",)),
    ("Browser/Portal", ("mozilla", "chrome", "safari", "console")),
    ("CLI", ("aws-cli", "mc/release")),
    ("DuckDB", ("duckdb",)),
    ("Python", ("python",)),
)
OTHER_METHOD = "Other"


def parse_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, bad_posts). ``records`` has one row per element of each
    body's Records, in order: post_id, pos, received_at, event_name,
    event_time (eventTime, else received_at), ip, user_agent, raw_key."""
    ok = F.expr("try_parse_json(body)").isNotNull()
    bad = posts.filter(~ok).withColumn("reason", F.lit("unparsable body"))
    parsed = posts.filter(ok).select(
        "post_id", "received_at", F.posexplode(F.from_json("body", ACCESS_BODY).Records).alias("pos", "r")
    )
    r = F.col("r")
    records = parsed.select(
        "post_id",
        F.col("pos").cast("int").alias("pos"),
        "received_at",
        r.eventName.alias("event_name"),
        F.coalesce(F.expr("try_to_timestamp(r.eventTime)"), F.col("received_at")).alias("event_time"),
        F.coalesce(r.requestParameters.sourceIPAddress, F.lit(UNKNOWN)).alias("ip"),
        F.coalesce(r.source.userAgent, F.lit(UNKNOWN)).alias("user_agent"),
        r.s3.object.key.alias("raw_key"),
    )
    return records, bad


def decode_key(raw: Column) -> Column:
    """Percent-decode an object key; '+' stays '+' (it is not a space in
    keys); malformed escapes leave the key as delivered."""
    return F.coalesce(F.call_function("try_url_decode", F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)


def object_gets(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gets, null_key): GET records with decoded ``object_key``, and the
    GET records without a key (to quarantine)."""
    g = records.filter(F.col("event_name").contains(GET_EVENT))
    return (
        g.filter(F.col("raw_key").isNotNull()).withColumn("object_key", decode_key(F.col("raw_key"))),
        g.filter(F.col("raw_key").isNull()).withColumn("reason", F.lit("null key")),
    )


def first_seen(gets: DataFrame, lock_seconds: int = LOCK_SECONDS) -> DataFrame:
    """Add ``kept`` to every GET record (see module docstring)."""
    w = lock_seconds * 1_000_000
    pair = ["ip", "object_key"]
    # record ids are given once and stored, so they hold for posts of any id
    ev = gets.withColumns({"_t": F.unix_micros(F.col("event_time")), "_rid": F.monotonically_increasing_id()})
    ev = cut_lineage(ev.withColumn("_b", F.floor(F.col("_t") / w)))

    # 1. bucket aggregates and burst starts; records without a time take no part
    by_pair = Window.partitionBy(*pair).orderBy("_b")
    buckets = ev.filter(F.col("_b").isNotNull()).groupBy(*pair, "_b").agg(
        F.min(F.struct("_t", "post_id", "pos", "_rid")).alias("_first"), F.max("_t").alias("_tmax")
    )
    in_burst = (F.lag("_b").over(by_pair) == F.col("_b") - 1) & (F.lag("_tmax").over(by_pair) > F.col("_first._t") - w)
    buckets = buckets.select(*pair, "_b", F.col("_first._rid").alias("_first"), (~F.coalesce(in_burst, F.lit(False))).alias("_starts"))
    # a later bucket's first record, unless it starts a burst and is kept anyway
    linked = F.when(~F.col("_starts"), F.col("_first"))
    buckets = cut_lineage(buckets.withColumns({
        "_follows": F.coalesce(F.lag("_b").over(by_pair) == F.col("_b") - 1, F.lit(False)),
        "_goes_on": F.coalesce(F.lead("_b").over(by_pair) == F.col("_b") + 1, F.lit(False)),
        "_nb2_rid": F.lead(linked, 2).over(by_pair),
    }))
    starts = buckets.filter("_starts").select(F.col("_first").alias("_rid"))

    # 2. successor at or after t + 60 s. After an empty bucket it starts a burst,
    # so only records followed by a record of the next bucket need one
    near = buckets.filter(F.col("_follows") | F.col("_goes_on"))
    ev2 = ev.select(*pair, "_b", "_t", "post_id", "pos", "_rid").join(near, [*pair, "_b"])
    ev2 = ev2.withColumn("_start", F.col("_starts") & (F.col("_rid") == F.col("_first")))
    events = ev2.filter("_follows").select(
        *pair, "_b", "_t", "post_id", "pos", F.lit(1).alias("_kind"), F.struct("_rid", "_start").alias("_event"), F.lit(None).alias("_probe")
    )
    probes = ev2.filter("_goes_on").select(
        *pair,
        (F.col("_b") + 1).alias("_b"),
        (F.col("_t") + w).alias("_t"),
        F.lit(None).cast("long").alias("post_id"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(0).alias("_kind"),
        F.lit(None).alias("_event"),
        F.struct("_rid", "_start", "_nb2_rid").alias("_probe"),
    )
    scan = Window.partitionBy(*pair, "_b").orderBy(
        F.desc("_t"), F.desc("_kind"), F.desc("post_id"), F.desc("pos"), F.desc("_event._rid")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = F.col("_hit")
    jump = cut_lineage(
        events.unionByName(probes)
        .withColumn("_hit", F.last("_event", ignorenulls=True).over(scan))
        .filter(F.col("_kind") == 0)
        .select(
            "_probe._rid",
            "_probe._start",
            F.when(hit.isNull(), F.col("_probe._nb2_rid")).when(~hit._start, hit._rid).alias("_next"),
        )
        .filter(F.col("_next").isNotNull())
    )

    # 3. pointer doubling from the burst starts that have a successor
    marked = jump.filter("_start").select("_rid")
    jump = jump.select("_rid", "_next")
    while True:
        reached = marked.join(jump, "_rid").select(F.col("_next").alias("_rid"))
        fresh = cut_lineage(reached.join(marked, "_rid", "left_anti").distinct())
        if fresh.isEmpty():
            break
        marked = cut_lineage(marked.unionByName(fresh))
        jump = cut_lineage(jump.alias("a").join(jump.alias("b"), F.col("a._next") == F.col("b._rid")).select(
            F.col("a._rid").alias("_rid"), F.col("b._next").alias("_next")
        ))
        if jump.isEmpty():
            break
    kept = starts.unionByName(marked).distinct().withColumn("kept", F.lit(True))
    out = ev.join(kept, "_rid", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))
    return out.drop("_t", "_rid", "_b")


def method(user_agent: Column) -> Column:
    ua = F.lower(user_agent)
    expr = F.lit(OTHER_METHOD)
    for name, needles in reversed(METHOD_RULES):
        cond = F.lit(False)
        for n in needles:
            cond = cond | ua.contains(n)
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def enrich(kept: DataFrame, *further: str) -> DataFrame:
    """Keys with at least three segments, split into version / data_type /
    format / file / region / country, with the access method and ``further`` columns."""
    seg = F.split("object_key", "/")
    file_name = F.element_at(seg, -1)
    region = F.substring_index(file_name, ".", 1)
    return kept.filter(F.size(seg) >= 3).select(
        "event_time",
        "ip",
        "object_key",
        F.element_at(seg, 1).alias("version"),
        F.element_at(seg, 2).alias("data_type"),
        F.element_at(seg, 3).alias("format"),
        file_name.alias("file_name"),
        region.alias("region"),
        F.substring(region, 1, 2).alias("country"),
        method(F.col("user_agent")).alias("method"),
        "user_agent",
        F.when(F.col("user_agent") == UNKNOWN, F.lit(FORWARD_BROWSER_AGENT)).otherwise(F.col("user_agent")).alias(
            "forward_user_agent"
        ),
        *further,
    )


def downloads(posts: DataFrame) -> DataFrame:
    """De-duplicated, classified download records from raw posts."""
    records, _ = parse_posts(posts)
    gets, _ = object_gets(records)
    return enrich(first_seen(gets).filter("kept"))


def encode_key(key: Column) -> Column:
    """Percent-encode an object key keeping '/' (and '~'); spaces as %20."""
    e = F.call_function("url_encode", key)
    e = F.replace(e, F.lit("%2F"), F.lit("/"))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("*"), F.lit("%2A"))


def fingerprint(ip: Column, key: Column) -> Column:
    """Lock key of a (client address, object key) pair: md5 of 'ip:key'."""
    return F.md5(F.concat_ws(":", ip, key))


def public_uri(key: Column, bucket: str = "bstock-public") -> Column:
    return F.concat(F.lit(f"s3://{bucket}/"), key)


def payload(enriched: DataFrame, domain: str = "buildstock") -> DataFrame:
    """Analytics event per kept download: name, url, props as JSON text."""
    props = F.struct("version", "data_type", "format", "file_name", "region", "country", "method")
    return enriched.select(
        "event_time",
        F.lit("download").alias("name"),
        F.lit(domain).alias("domain"),
        F.concat(F.lit("/"), encode_key(F.col("object_key"))).alias("url"),
        F.to_json(props).alias("props"),
        "forward_user_agent",
        "ip",
    )


def utc_field(ts: Column, fmt: str, session_tz: str) -> Column:
    """Calendar text of an instant in UTC, whatever the session time zone
    (date_format renders in the session zone)."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), fmt)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding the instant (epoch-aligned window)."""
    return F.window(ts, "1 hour").start
