"""Stays of devices: where each was, from when to when.

A stay is a longest run of neighbouring messages of one device from one place, each
less than ``LONGEST_GAP`` after the one before. Runs are first found within each
minute of a device, then joined across minutes, where only the first and the last
run of a minute can go on. So a busy device is spread over tasks, and a late message
changes the runs of a single minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LONGEST_GAP = "INTERVAL 4 HOURS"
MINUTE = ["key", "minute"]


def minute_of(timestamp: str) -> Column:
    """The minute of a timestamp, counted since 1970 whatever the session's time zone."""
    return F.unix_date(F.to_date(timestamp)).cast("long") * 1440 + F.hour(timestamp) * 60 + F.minute(timestamp)


def runs_in_minutes(steps: DataFrame) -> DataFrame:
    """Runs of one ``location`` within each minute of a ``key``, numbered in order.

    ``steps`` are ordered by ``timestamp``, then ``partition``, then ``offset``.
    ``at_edge`` marks the first and the last run of a minute.
    """
    in_order = Window.partitionBy(*MINUTE).orderBy("timestamp", "partition", "offset", "location")
    minutes = steps.withColumn("minute", minute_of("timestamp"))
    moved = F.coalesce(F.col("location") != F.lag("location").over(in_order), F.lit(True))
    numbered = minutes.withColumn("moved", moved.cast("long")).withColumn("run", F.sum("moved").over(in_order))
    runs = numbered.groupBy(*MINUTE, "run").agg(
        F.first("location").alias("location"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
    )
    last = F.max("run").over(Window.partitionBy(*MINUTE))
    return runs.withColumn("at_edge", (F.col("run") == 1) | (F.col("run") == last))


def join_runs(runs: DataFrame) -> DataFrame:
    """``key, location, first_seen, last_seen, messages`` of every stay, from the runs of all minutes."""
    stay = ["key", "location", "first_seen", "last_seen", "messages"]
    in_order = Window.partitionBy("key").orderBy("minute", "run")
    before = lambda column: F.lag(column).over(in_order)
    goes_on = (
        (before("minute") < F.col("minute"))
        & (before("location") == F.col("location"))
        & (F.col("first_seen") < before("last_seen") + F.expr(LONGEST_GAP))
    )
    edges = runs.where("at_edge").withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
    joined = edges.withColumn("stay", F.sum("begins").over(in_order)).groupBy("key", "stay").agg(
        F.first("location").alias("location"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("messages").alias("messages"),
    )
    return joined.select(*stay).union(runs.where("not at_edge").select(*stay))
