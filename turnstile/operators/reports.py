"""Counts over validated visits, output messages and landing files.

Every report is one aggregation with partial aggregation before the shuffle,
so its shuffle carries at most one row per group per task, however skewed the
groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import BLANK_PATTERN, split_lines
from turnstile.operators.visits import ACCEPTED


def _rejected() -> F.Column:
    return F.count_if(~F.col("status").eqNullSafe(F.lit(ACCEPTED)))


def reject_rate_by_location(validated: DataFrame) -> DataFrame:
    """Per location text: ``records``, ``rejected`` and ``reject_share``."""
    counts = validated.groupBy("location").agg(
        F.count(F.lit(1)).alias("records"), _rejected().alias("rejected")
    )
    return counts.withColumn("reject_share", F.col("rejected") / F.col("records"))


def routing_counts_by_hour(validated: DataFrame) -> DataFrame:
    """Per hour of the visit time (0 to 23): ``accepted`` and ``rejected``."""
    hour = F.substring("time", 1, 2).cast("int")
    return validated.groupBy(hour.alias("hour")).agg(
        F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
        _rejected().alias("rejected"),
    )


def reject_counts_by_device(validated: DataFrame) -> DataFrame:
    """Per non-null record key: ``records`` and ``rejected``."""
    counts = validated.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), _rejected().alias("rejected"), F.count("key").alias("_keyed")
    )
    # A filter on the key itself would reach the scan and skip records before they are checked.
    return counts.where(F.col("_keyed") > 0).drop("_keyed")


def output_messages_by_day(messages: DataFrame) -> DataFrame:
    """Per broker day and topic: ``messages`` and ``tombstones`` (null values)."""
    return messages.groupBy(F.to_date("timestamp").alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )


def file_line_counts(files: DataFrame) -> DataFrame:
    """Per file: ``lines``, ``blank_lines`` and ``kept_lines``, without exploding."""
    lines = split_lines("content")
    blank = F.filter(lines, lambda line: line.rlike(BLANK_PATTERN))
    return files.select(
        "path",
        F.size(lines).cast("bigint").alias("lines"),
        F.size(blank).cast("bigint").alias("blank_lines"),
    ).withColumn("kept_lines", F.col("lines") - F.col("blank_lines"))
