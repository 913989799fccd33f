"""Data-quality checks around the validator.

These find what would stop the strict validator, where it corrects the claimed
status, where the strict and lenient rules disagree, which locations the
timetable does not know, which of those are near misses of a known name, and
which records were delivered more than once. All aggregate with partial
(map-side) aggregation first, so a hot location, key or repeated value adds at
most one row per task to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.functions.names import normal_name
from turnstile.functions.text import field, split_fields
from turnstile.functions.times import is_valid_time, time_of_day_ns
from turnstile.operators.timetable import mark_open
from turnstile.operators.visits import (
    ACCEPTED,
    LENIENT_REJECTED,
    REJECTED,
    lenient_fields,
    strict_record_check,
)

NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"


def malformed_reason(value: Column | str = "value", *, nullable: bool = True) -> Column:
    """Why the strict validator would stop on a line, or null if it would not.

    The first reason that applies: ``null_value``, ``too_few_fields`` (under
    three fields after trailing empty fields are dropped), ``bad_time`` (field
    2 is not a valid time, nothing trimmed).
    """
    text = F.col(value) if isinstance(value, str) else value
    fields = split_fields(text)
    reason = F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS)).when(
        ~is_valid_time(field(fields, 2)), F.lit(BAD_TIME)
    )
    if nullable:
        reason = F.when(text.isNull(), F.lit(NULL_VALUE)).otherwise(reason)
    return reason


def malformed_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Records the strict validator would stop on, with a ``reason``."""
    return records.withColumn("reason", malformed_reason(value)).where(F.col("reason").isNotNull())


def status_corrections(validated: DataFrame) -> DataFrame:
    """Visits whose ``claimed`` text differs from the recomputed ``status``."""
    return validated.where(~F.col("claimed").eqNullSafe(F.col("status")))


def strict_lenient_disagreements(
    records: DataFrame, index: DataFrame, value: str = "value", **join_options
) -> DataFrame:
    """Records where exactly one of the two validators says ``OK``.

    Adds ``strict_status`` (fields 1 and 2 as written; a malformed record stops
    the job) and ``lenient_status`` (both fields trimmed first).
    """
    checked = records.where(strict_record_check(value, check_time=True))
    lenient_location, lenient_time, well_formed = lenient_fields(value)
    staged = checked.withColumn("_fields", split_fields(value)).select(
        "*",
        field(F.col("_fields"), 1).alias("_strict_location"),
        time_of_day_ns(field(F.col("_fields"), 2), validated=True).alias("_strict_ns"),
        F.when(well_formed, lenient_location).alias("_lenient_location"),
        F.when(well_formed, time_of_day_ns(lenient_time, validated=True)).alias("_lenient_ns"),
    )
    strict = mark_open(staged, index, "_strict_location", "_strict_ns", "_strict_open", **join_options)
    both = mark_open(strict, index, "_lenient_location", "_lenient_ns", "_lenient_open", **join_options)
    both = both.withColumn(
        "strict_status", F.when(F.col("_strict_open"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    ).withColumn(
        "lenient_status",
        F.when(F.col("_lenient_open"), F.lit(ACCEPTED)).otherwise(F.lit(LENIENT_REJECTED)),
    )
    disagree = (F.col("strict_status") == ACCEPTED) != (F.col("lenient_status") == ACCEPTED)
    return both.where(disagree).select(*records.columns, "strict_status", "lenient_status")


def known_locations(hours: DataFrame) -> DataFrame:
    """Every location text that has an opening-hours row."""
    return hours.select("location").distinct()


def unknown_locations(visits: DataFrame, hours: DataFrame) -> DataFrame:
    """Per location text with no opening-hours row: ``location, records``.

    Matching is exact; the empty text is a location like any other. Visits are
    counted per location first, so a busy place is one row when it is looked up.
    """
    counted = visits.groupBy("location").agg(F.count(F.lit(1)).alias("records"))
    return counted.join(known_locations(hours), "location", "left_anti")


def near_miss_locations(unknown: DataFrame, hours: DataFrame) -> DataFrame:
    """Pair unknown locations with known names of the same normal form.

    ``unknown`` has ``location, records`` (see ``unknown_locations``). Each
    distinct name is normalized once; the pairs come from an equi-join on the
    normal form, so no name is compared with every other.
    """
    candidates = known_locations(hours).select(
        F.col("location").alias("candidate"), normal_name("location").alias("_normal")
    )
    misses = unknown.select("location", "records", normal_name("location").alias("_normal"))
    return misses.join(candidates, "_normal").select("location", "candidate", "records")


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of records with equal topic, key and value (nulls equal).

    Columns: ``topic, key, value, copies, first_timestamp, last_timestamp``;
    only groups of two or more are listed.
    """
    groups = records.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.where(F.col("copies") >= 2)


# Offsets per block when late records are found: a window never holds more
# than this many records, however large one broker partition grows.
DEFAULT_OFFSET_BLOCK = 65_536


def late_records(
    records: DataFrame,
    *,
    block_size: int = DEFAULT_OFFSET_BLOCK,
) -> DataFrame:
    """Records stamped earlier than some record before them in their partition.

    "Before" means a lower offset in the same topic and broker partition.
    Adds ``latest_before`` (the latest broker timestamp among those records)
    and ``late_by_us`` (how much earlier this record is stamped, in
    microseconds); only late records are kept.

    The running maximum is computed in two levels so that no window holds a
    whole partition: offsets are cut into blocks of ``block_size``; each
    block's maximum is combined over the earlier blocks of its partition (a
    small table, one row per block), and a window inside each block adds the
    earlier records of the block itself.
    """
    keys = ["topic", "partition", "_block"]
    blocked = records.withColumn("_block", F.floor(F.col("offset") / F.lit(block_size)))
    block_max = blocked.groupBy(*keys).agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = block_max.select(*keys, F.max("_block_max").over(earlier_blocks).alias("_carried")).where(
        F.col("_carried").isNotNull()
    )
    within = Window.partitionBy(*keys).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = blocked.join(carried, keys, "left").withColumn(
        "latest_before", F.greatest(F.max("timestamp").over(within), F.col("_carried"))
    )
    late = with_prior.where(F.col("timestamp") < F.col("latest_before"))
    return late.withColumn(
        "late_by_us", F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("latest_before"))
    ).drop("_block", "_carried")
