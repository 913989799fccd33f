"""Busiest moments of places, and opening hours that the claims of visits suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.functions.text import field, split_fields
from turnstile.functions.times import time_of_day_ns
from turnstile.operators.running import add_running, add_running_sum, in_blocks
from turnstile.operators.trips import decode_complete_visits
from turnstile.operators.visits import ACCEPTED, REJECTED, require_valid_time, strict_record_check


def peak_presence(accepted: DataFrame) -> DataFrame:
    """Per ``day`` and ``location``, the ``peak`` of devices there at once, and ``peak_ns``, when it was first reached.

    A device is at the place of a step until the next later step of its day, or
    until midnight. Messages without a key or a value are left out.
    """
    visits = require_valid_time(decode_complete_visits(accepted.where(F.col("key").isNotNull())))
    steps = visits.select(
        F.to_date("timestamp").alias("day"), "key", "location", time_of_day_ns("time", validated=True).alias("at")
    ).distinct()
    # The next later time of a trip: in the same block of the day, or the first of the next block that has any.
    trip = ["day", "key"]
    times = in_blocks(steps.select(*trip, "at").distinct(), "at")
    firsts = times.groupBy(*trip, "block").agg(F.min("at").alias("first"))
    firsts = firsts.select(*trip, "block", F.lead("first").over(Window.partitionBy(*trip).orderBy("block")).alias("later"))
    follows = F.lead("at").over(Window.partitionBy(*trip, "block").orderBy("at"))
    until = times.withColumn("soon", follows).join(firsts, [*trip, "block"]).select(*trip, "at", F.coalesce("soon", "later").alias("until"))
    stays = steps.join(until, [*trip, "at"])
    arrivals = stays.select("day", "location", "at", F.lit(1).alias("change"))
    departures = stays.where("until is not null").select("day", "location", F.col("until").alias("at"), F.lit(-1).alias("change"))
    changes = arrivals.union(departures).groupBy("day", "location", "at").agg(F.sum("change").alias("change"))
    present = add_running_sum(in_blocks(changes, "at"), ["day", "location"], "at", "change", "present")
    busiest = present.groupBy("day", "location").agg(F.max(F.struct("present", -F.col("at"))).alias("busiest"))
    return busiest.select("day", "location", F.col("busiest.present").alias("peak"), (-F.col("busiest.col2")).alias("peak_ns"))


def suggest_opening_hours(records: DataFrame) -> DataFrame:
    """Per ``location`` the range of times that agrees with most claimed statuses.

    A claim of ``OK`` agrees with a range that holds its time, one of ``NOK`` with a
    range that doesn't. Both ends, ``start_ns`` and ``end_ns``, are times of ``OK``
    claims; of equally good ranges the one that starts, then ends, first is taken. A
    malformed record stops the job.
    """
    fields = split_fields("value")
    claims = records.where(strict_record_check("value", check_time=True)).select(
        field(fields, 1).alias("location"),
        time_of_day_ns(field(fields, 2), validated=True).alias("at"),
        field(fields, 3).alias("claim"),
    )
    opened, closed = (F.count_if(F.col("claim") == claim) for claim in (ACCEPTED, REJECTED))
    times = claims.where(F.col("claim").isin(ACCEPTED, REJECTED)).groupBy("location", "at").agg(
        opened.alias("open"), (opened - closed).alias("gain")
    )
    # A range gains its open claims and loses its closed ones: the rise of a running sum between both ends.
    summed = add_running_sum(in_blocks(times, "at"), ["location"], "at", "gain", "sum")
    start = F.when(F.col("open") > 0, F.struct((F.col("sum") - F.col("gain")).alias("before"), F.col("at").alias("start_ns")))
    starts = add_running(summed.withColumn("start", start), ["location"], "at", "start", "lowest", F.min, F.least)
    rise = F.col("sum") - F.col("lowest.before")
    ranges = F.when(F.col("open") > 0, F.struct(-rise, F.col("lowest.start_ns").alias("start_ns"), F.col("at").alias("end_ns"), rise.alias("rise")))
    closed = F.sum(F.col("open") - F.col("gain"))
    best = starts.groupBy("location").agg(
        F.min(ranges).alias("best"), closed.alias("closed"), (F.sum("open") + closed).alias("claims")
    )
    return best.where("best is not null").select(
        "location", "best.start_ns", "best.end_ns", (F.col("closed") + F.col("best.rise")).alias("agreeing"), "claims"
    )
