"""Jobs over the output topics: decode, audit and re-validate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.messages import decoded_visit, encode_visit, message_check
from turnstile.operators.timetable import mark_open
from turnstile.functions.times import time_of_day_ns
from turnstile.operators.visits import ACCEPTED, audit_line, require_valid_time


def decode_visits(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``location``, ``time`` and ``status`` decoded from each message.

    A null or empty value gives three nulls. A value that is not a JSON object,
    or has a field other than the three, stops the job.
    """
    visit = decoded_visit(value)
    return messages.where(message_check(value)).withColumn("_visit", visit).select(
        *[c for c in messages.columns if c not in ("location", "time", "status")],
        F.col("_visit.location").alias("location"),
        F.col("_visit.time").alias("time"),
        F.col("_visit.status").alias("status"),
    )


def with_payload(messages: DataFrame, value: str = "value") -> DataFrame:
    """Only messages with a non-null, non-empty value (no tombstones)."""
    return messages.where(F.col(value).isNotNull() & (F.col(value) != ""))


def audit_from_outputs(messages: DataFrame) -> DataFrame:
    """The audit line of every output message: ``topic, partition, offset, line``."""
    decoded = decode_visits(with_payload(messages))
    return decoded.select("topic", "partition", "offset", audit_line().alias("line"))


def revalidate_dead_letters(dead_letters: DataFrame, index: DataFrame, **join_options) -> DataFrame:
    """Dead letters that pass against the current timetable, as new messages.

    Keeps every column but ``value``, which becomes the accepted message with
    the decoded location and time and status ``OK``. A decoded time that is
    not a valid time stops the job.
    """
    decoded = require_valid_time(decode_visits(with_payload(dead_letters)))
    timed = decoded.withColumn("_time_ns", time_of_day_ns("time", validated=True))
    passing = mark_open(timed, index, "location", "_time_ns", **join_options).where(F.col("_open"))
    keep = [c for c in dead_letters.columns if c != "value"]
    return passing.select(*keep, encode_visit(status=F.lit(ACCEPTED)).alias("value"))


def stale_accepted(accepted: DataFrame, index: DataFrame, **join_options) -> DataFrame:
    """Accepted messages whose visit the current opening hours reject.

    Keeps every column and adds the decoded ``location``, ``time`` and
    ``status``. Tombstones are skipped; a decoded time that is not a valid
    time stops the job.
    """
    decoded = require_valid_time(decode_visits(with_payload(accepted)))
    timed = decoded.withColumn("_time_ns", time_of_day_ns("time", validated=True))
    looked_up = mark_open(timed, index, "location", "_time_ns", **join_options)
    return looked_up.where(~F.col("_open")).drop("_time_ns", "_open")
