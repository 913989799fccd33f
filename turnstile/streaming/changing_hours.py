"""The validator stream under opening hours that change while it runs.

Every version of the hours is a table of its own in one folder, named for the broker
time from which it holds. A visit is judged by the version that held when it was
sent, so late visits, redone batches and restarts give the same result. The stream
looks for new versions at every micro-batch; a version must be there before the first
record it applies to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.operators import visits as ops
from turnstile.operators.timetable import build_timetable, index_timetable
from turnstile.sources.topics import spread

FIRST = dt.datetime(1970, 1, 1)
VERSION = "valid_from bigint, location string, start_ns bigint, end_ns bigint"
VERDICTS = "partition int, offset bigint, key string, location string, time string, status string, topic string"


def publish_hours(hours: DataFrame, versions: str, valid_from: dt.datetime = FIRST) -> None:
    """Make opening-hours rows valid for visits sent from ``valid_from`` on, in place of all earlier ones."""
    micros = (valid_from - FIRST) // dt.timedelta(microseconds=1)
    index_timetable(build_timetable(hours)).write.mode("overwrite").parquet(f"{versions}/valid_from={micros}")


def validate_by_version(records: DataFrame, versions: str) -> DataFrame:
    """Parse, validate and route records by the hours that held at their ``timestamp``.

    A record sent before the first version is at no known place.
    """
    hours = records.sparkSession.read.schema(VERSION).parquet(versions)
    # One number for each change of the hours.
    starts = [row["valid_from"] for row in hours.select("valid_from").distinct().collect()]
    sent = F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'{FIRST}', timestamp)")
    held = F.array_max(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda start: start <= F.col("_sent")))
    versioned = records.withColumn("_sent", sent).withColumn("_version", held)
    # Locations are looked up together with the version that applies to them.
    place = F.concat_ws("|", F.col("_version").cast("string"), "location")
    index = hours.withColumn("location", F.concat_ws("|", F.col("valid_from").cast("string"), "location"))
    visits = ops.parse_visits(versioned)
    return ops.route_visits(ops.validate_visits(visits, index, place)).drop("_sent", "_version")


def start_changing_hours_stream(
    records: DataFrame, versions: str, target: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Validate a stream of records into both outputs by the ``versions`` of the hours."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        routed = validate_by_version(spread(batch), versions).select("partition", "offset", "key", "location", "time", "status", "topic")
        routed.write.mode("overwrite").partitionBy("topic").option("compression", "gzip").parquet(f"{target}/batch={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_verdicts(spark: SparkSession, target: str) -> DataFrame:
    """What both outputs hold."""
    columns = ["partition", "offset", "key", "location", "time", "status", "topic"]
    return spark.read.schema(VERDICTS).parquet(target).select(*columns)
