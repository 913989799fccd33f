"""Visits that the validator has not answered in time, found by following its input and outputs.

Every micro-batch is reduced to one row for each visit and minute, in a folder of its
own that a replay replaces as a whole. These rows can be merged in any order, so
records and messages may arrive late and in any batches, and no state is kept. A visit
that is sent very often, such as one without a key at a busy place, takes no more than
one row a minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from turnstile.operators.stays import minute_of
from turnstile.operators.trips import decode_complete_visits, well_formed_visits

VISIT_MINUTE = ("key", "location", "time", "minute")
TRAFFIC = (
    "key string, location string, time string, minute bigint, records bigint,"
    " sent timestamp_ntz, first_answer timestamp_ntz, last_answer timestamp_ntz"
)


def _merged(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy(*VISIT_MINUTE).agg(
        F.sum("records").alias("records"),
        F.max("sent").alias("sent"),
        F.min("first_answer").alias("first_answer"),
        F.max("last_answer").alias("last_answer"),
    )


def start_answers_stream(
    records: DataFrame, messages: DataFrame, target: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the input ``records`` and the output ``messages`` and log their traffic under ``target``.

    Malformed records never give a message and are left out, and so are messages
    without a payload. A value that is not a whole visit message stops the query.
    """
    records.sparkSession.createDataFrame([], TRAFFIC).write.mode("ignore").parquet(f"{target}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merged(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    never = F.lit(None).cast("timestamp_ntz")
    minute = minute_of("timestamp").alias("minute")
    visit = ("key", "location", "time", minute)
    received = well_formed_visits(records).select(
        *visit, F.lit(1).alias("records"), F.col("timestamp").alias("sent"), never.alias("first_answer"), never.alias("last_answer")
    )
    answers = decode_complete_visits(messages.where("value <> ''")).select(
        *visit, F.lit(0).alias("records"), never.alias("sent"), F.col("timestamp").alias("first_answer"), F.col("timestamp").alias("last_answer")
    )
    writer = received.union(answers).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_unanswered(spark: SparkSession, target: str, delay: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """``key, location, time, sent, records`` of visits without a message within ``delay``.

    Equal visits of a minute are one, ``sent`` at the latest of their times. A message
    answers every equal visit sent up to ``delay`` before it, bounds included. Visits
    whose delay has not passed by the newest time stamp in the log are still open and
    left out. ``delay`` is a minute or more.
    """
    if delay < dt.timedelta(minutes=1):
        raise ValueError("visits are told apart by minutes, so the delay must be a minute or more")
    traffic = _merged(spark.read.schema(TRAFFIC).parquet(target))
    newest = traffic.agg(F.max(F.greatest("sent", "last_answer"))).first()[0]
    later = Window.partitionBy("key", "location", "time").orderBy("minute").rowsBetween(1, Window.unboundedFollowing)
    due = F.col("sent") + F.lit(delay)
    at_once = F.coalesce(F.col("last_answer") >= F.col("sent"), F.lit(False))
    in_time = F.coalesce(F.col("next_answer") <= due, F.lit(False))
    judged = traffic.withColumn("next_answer", F.min("first_answer").over(later))
    return judged.where(~at_once & ~in_time & (due < F.lit(newest))).select("key", "location", "time", "sent", "records")
