"""Profiling of raw, uncleaned event rows.

These run before any cleaning: fields are taken as written, untrimmed, and
a missing field counts as the empty string. Every profile is one pass of
partial aggregates, so it scales with the file and never collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import EVENT_TIME_PATTERN, NUMBER_PATTERN, ratio
from shoplens.schemas import EVENT_TYPES, IDENTITY_KEYS, RAW_FIELDS

# Lenient time forms accepted when profiling: the event format with a space
# or 'T' between date and time, optionally ending in 'Z' (after ' UTC' is cut).
LENIENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"


def as_written(raw: DataFrame) -> DataFrame:
    """The nine fields with NULL read as ''."""
    others = [c for c in raw.columns if c not in RAW_FIELDS]
    return raw.select(*others, *[F.coalesce(F.col(n), F.lit("")).alias(n) for n in RAW_FIELDS])


def lenient_time(s):
    """Parse leniently: optional ' UTC' suffix, space or 'T', optional 'Z'."""
    bare = F.regexp_replace(s, " UTC$", "")
    norm = F.regexp_replace(F.regexp_replace(bare, "Z$", ""), "T", " ")
    return F.when(bare.rlike(LENIENT_TIME_PATTERN),
                  F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss")))


def strict_time_ok(s):
    """True when the string is ``yyyy-MM-dd HH:mm:ss`` with an optional ' UTC'."""
    bare = F.regexp_replace(s, " UTC$", "")
    return bare.rlike(EVENT_TIME_PATTERN) & \
        F.try_to_timestamp(bare, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def finite_number(s):
    """The string as a finite DOUBLE, or NULL."""
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def profile_cardinality(raw: DataFrame) -> DataFrame:
    """Rows and distinct users, sessions and products ('' counts as a value)."""
    r = as_written(raw)
    return r.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("user_session").alias("sessions"),
                 F.count_distinct("product_id").alias("products"))


def profile_event_types(raw: DataFrame) -> DataFrame:
    """Count and percent (2 dp) of each raw event type string, most frequent first."""
    per = as_written(raw).groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
    # Raw type strings are unbounded (junk values), so the total is a
    # one-row aggregate broadcast to every group, not a global window.
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    return per.crossJoin(F.broadcast(total)) \
        .select("event_type", "n", ratio(F.col("n") * 100, F.col("_total"), 2).alias("pct")) \
        .orderBy(F.col("n").desc(), "event_type")


def profile_time_range(raw: DataFrame) -> DataFrame:
    """First and last parseable time and the number of distinct UTC days."""
    t = lenient_time(F.col("event_time"))
    return raw.select(t.alias("t")).agg(
        F.min("t").alias("first_event"), F.max("t").alias("last_event"),
        F.count_distinct(F.to_date("t")).alias("days"))


def profile_quality(raw: DataFrame) -> DataFrame:
    """Eleven independent counters of bad or empty fields (a row may count in several)."""
    r = as_written(raw)
    p = finite_number(F.col("price"))
    c = F.col
    return r.agg(
        F.count_if(~strict_time_ok(c("event_time"))).alias("bad_time"),
        F.count_if(~c("event_type").isin(*EVENT_TYPES)).alias("bad_type"),
        F.count_if(c("product_id") == "").alias("empty_product"),
        F.count_if(c("category_code") == "").alias("empty_category_code"),
        F.count_if(c("brand") == "").alias("empty_brand"),
        F.count_if(c("price") == "").alias("empty_price"),
        F.count_if(c("user_id") == "").alias("empty_user"),
        F.count_if(c("user_session") == "").alias("empty_session"),
        F.count_if((c("price") != "") & p.isNull()).alias("unparsable_price"),
        F.count_if(p < 0).alias("negative_price"),
        F.count_if(p == 0).alias("zero_price"))


def value_bucket(value: Column) -> Column:
    """A whole number that grows with the value; one bucket is a thousandth of it wide, and there are at most 1.5 million."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1000).cast("int")


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle ones.

    Equal values are counted before the shuffle. Running sums over the buckets of
    a group show in which one or two the middle lies; only the distinct values of
    these are put in order. So no task ranks a group, however many rows or values
    it has, and nothing is broadcast.
    """
    values = df.groupBy(group, F.col(value).alias("value")).agg(F.count("*").alias("rows")).withColumn("bucket", value_bucket(F.col("value")))
    whole = Window.partitionBy(group)
    last = F.sum("rows").over(whole.orderBy("bucket"))
    buckets = values.groupBy(group, "bucket").agg(F.sum("rows").alias("rows")).select(
        group, "bucket", (last - F.col("rows")).alias("before"), last.alias("last"), F.sum("rows").over(whole).alias("total"))
    lower, upper = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)

    def holds(middle: Column, start: Column, end: Column) -> Column:
        return (start <= middle) & (middle < end)

    middle = buckets.where(holds(lower, F.col("before"), F.col("last")) | holds(upper, F.col("before"), F.col("last")))
    end = F.col("before") + F.sum("rows").over(Window.partitionBy(group, "bucket").orderBy("value"))
    ranked = values.join(middle, [group, "bucket"]).withColumn("end", end).withColumn("start", F.col("end") - F.col("rows"))
    found = [F.max(F.when(holds(m, F.col("start"), F.col("end")), F.col("value"))) for m in (lower, upper)]
    return ranked.groupBy(group).agg(((found[0] + found[1]) / 2).alias("median"))


def profile_prices(raw: DataFrame) -> DataFrame:
    """Per raw event type: min, mean, median, max of finite prices, purchase revenue.

    The median is exact (mean of the two middle values for an even count)
    and computed by ``exact_median``, so even a type holding most rows is
    never ranked in one task.
    """
    r = as_written(raw).withColumn("_p", finite_number(F.col("price"))) \
        .filter("_p IS NOT NULL").select("event_type", "_p")
    stats = r.groupBy("event_type").agg(
        F.min("_p").alias("min_price"), F.avg("_p").alias("avg_price"),
        F.max("_p").alias("max_price"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("_p"))), F.lit(0.0))
        .alias("revenue"))
    med = exact_median(r, "event_type", "_p")
    return stats.join(med, "event_type").select(
        "event_type", "min_price", "avg_price", F.col("median").cast("double").alias("median_price"),
        "max_price", "revenue")


def profile_category_depth(raw: DataFrame) -> DataFrame:
    """Histogram of category code depth, 0 for an empty code."""
    code = F.coalesce(F.col("category_code"), F.lit(""))
    depth = F.when(code == "", F.lit(0)).otherwise(F.size(F.split(code, r"\.", -1)))
    return raw.groupBy(depth.cast("int").alias("depth")).agg(F.count(F.lit(1)).alias("n"))


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Rows, distinct event identities (values as written) and duplicates."""
    r = as_written(raw)
    ident = r.select(*IDENTITY_KEYS).distinct().agg(F.count(F.lit(1)).alias("distinct_identities"))
    rows = r.agg(F.count(F.lit(1)).alias("rows"))
    return rows.crossJoin(ident).select(
        "rows", "distinct_identities",
        (F.col("rows") - F.col("distinct_identities")).alias("duplicates"))


def profile_raw_file(raw: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per finished file: rows, distinct identities, bad times and types.

    Files whose name ends in ``.tmp`` are unfinished uploads and skipped.
    The distinct identities are counted by a two-level aggregate (file and
    identity, then file), so a large file is spread over many tasks.
    """
    r = as_written(raw.filter(~F.col(file_col).endswith(".tmp")))
    t = lenient_time(F.col("event_time"))
    per = r.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~strict_time_ok(F.col("event_time"))).alias("bad_time"),
        F.count_if(~F.col("event_type").isin(*EVENT_TYPES)).alias("bad_type"),
        F.count_if(F.col("user_session") == "").alias("empty_session"),
        F.min(t).alias("first_event"), F.max(t).alias("last_event"))
    ident = r.select(file_col, *IDENTITY_KEYS).distinct().groupBy(file_col) \
        .agg(F.count(F.lit(1)).alias("distinct_identities"))
    return per.join(ident, file_col).select(
        file_col, "rows", "distinct_identities", "bad_time", "bad_type", "empty_session",
        "first_event", "last_event")
