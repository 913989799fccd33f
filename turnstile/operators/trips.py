"""What the output messages say about movement, and whether they match the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.functions.text import field, split_fields
from turnstile.functions.times import is_valid_time, time_of_day_ns
from turnstile.operators.messages import decode_visits, with_payload
from turnstile.operators.visits import require_valid_time

HOUR_NS = 3600 * 10**9
# The type of a message whose three fields are all texts.
TEXT_FIELDS = "OBJECT<location: STRING, status: STRING, time: STRING>"


def decode_complete_visits(messages: DataFrame, tombstones: bool = False) -> DataFrame:
    """Decoded messages; one that lacks a field, or has one that is no text, stops the job.

    Messages without a payload are left out, or decoded to nulls with ``tombstones``.
    """
    decoded = decode_visits(messages if tombstones else with_payload(messages))
    complete = F.col("location").isNotNull() & F.col("time").isNotNull() & F.col("status").isNotNull()
    texts = F.schema_of_variant(F.try_parse_json("value")) == TEXT_FIELDS
    stop = lambda reason: F.raise_error(F.concat(F.lit(reason), F.col("value")))
    empty = F.coalesce(F.col("value"), F.lit("")) == ""
    return decoded.where(
        F.when(empty & F.lit(tombstones), F.lit(True))
        .when(~complete, stop("message lacks a field: "))
        .when(texts, F.lit(True))
        .otherwise(stop("message has a field that is no text: "))
    )


def trip_flows(accepted: DataFrame) -> DataFrame:
    """Moves between places: ``origin``, ``destination``, ``moves`` and ``devices``.

    A trip holds the accepted visits of one key on one broker day, in order of
    the visit time and then of the location. Equal visits of a trip count once.
    A move is a step to another location. Messages without a key are left out.

    Steps are put in order within each hour of a trip, and the last step of an
    hour is then followed by the first of the next hour that has any, so that a
    busy device's trip is spread over tasks.
    """
    visits = require_valid_time(decode_complete_visits(accepted.where(F.col("key").isNotNull())))
    steps = visits.select(
        "key", F.to_date("timestamp").alias("day"), time_of_day_ns("time", validated=True).alias("at"), "location"
    ).distinct()
    hourly = steps.withColumn("hour", F.floor(F.col("at") / HOUR_NS))
    in_hour = Window.partitionBy("key", "day", "hour").orderBy("at", "location")
    within = hourly.select("key", F.col("location").alias("origin"), F.lead("location").over(in_hour).alias("destination"))
    step = F.struct("at", "location")
    ends = hourly.groupBy("key", "day", "hour").agg(F.min(step).alias("first"), F.max(step).alias("last"))
    in_day = Window.partitionBy("key", "day").orderBy("hour")
    between = ends.select(
        "key", F.col("last.location").alias("origin"), F.lead("first.location").over(in_day).alias("destination")
    )
    moves = within.union(between).where("origin <> destination")
    by_device = moves.groupBy("origin", "destination", "key").agg(F.count(F.lit(1)).alias("moves"))
    return by_device.groupBy("origin", "destination").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("devices")
    )


def well_formed_visits(records: DataFrame) -> DataFrame:
    """The records that the strict validator can judge, with ``location`` and ``time``."""
    fields = split_fields("value")
    well_formed = F.col("value").isNotNull() & (F.size(fields) >= 3) & is_valid_time(field(fields, 2))
    return records.where(well_formed).withColumns({"location": field(fields, 1), "time": field(fields, 2)})


def reconcile_outputs(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Visits whose input ``records`` and output ``messages`` differ in number.

    A visit is a distinct key, location and time, as text. Malformed records
    never give a message and are left out, and so are tombstones.
    """
    received = well_formed_visits(records).select("key", "location", "time", F.lit(1).alias("in"), F.lit(0).alias("out"))
    sent = decode_complete_visits(messages).select("key", "location", "time", F.lit(0).alias("in"), F.lit(1).alias("out"))
    counts = received.union(sent).groupBy("key", "location", "time").agg(
        F.sum("in").alias("records"), F.sum("out").alias("messages")
    )
    return counts.where("records <> messages")
