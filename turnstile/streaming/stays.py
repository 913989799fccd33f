"""A table of each device's stays, kept up to date by a stream.

Every micro-batch adds its messages to a log and works out the runs of the minutes
that it touched anew, from all messages of those minutes. Late messages therefore
correct earlier stays at the cost of the minutes they fall into. Both results of a
batch are folders of its own, which a replay replaces as a whole. The table joins the
newest runs of every minute to stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from turnstile.operators.messages import with_payload
from turnstile.operators.stays import MINUTE, join_runs, minute_of, runs_in_minutes
from turnstile.operators.trips import decode_complete_visits

STEPS = "key string, location string, timestamp timestamp_ntz, partition int, offset bigint, day date"
RUNS = (
    "key string, minute bigint, run bigint, location string, first_seen timestamp_ntz,"
    " last_seen timestamp_ntz, messages bigint, at_edge boolean"
)


def start_stays_stream(accepted: DataFrame, target: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Follow the accepted visits and keep the stays of every device under ``target``.

    Messages without a key or a value are left out. A value that is not a whole
    visit message stops the query.
    """
    log, runs = f"{target}/steps", f"{target}/runs"
    accepted.sparkSession.createDataFrame([], RUNS).write.mode("ignore").parquet(f"{runs}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{log}/batch={batch_id}")
        steps = spark.read.schema(f"{STEPS}, batch bigint").parquet(log)
        arrived = steps.where(F.col("batch") == batch_id)
        # The days keep the scan of the log to the folders that can hold those minutes.
        days = [row["day"] for row in arrived.select("day").distinct().collect()]
        minute = minute_of("timestamp")
        touched = arrived.select("day", "key", minute.alias("minute")).distinct()
        known = steps.where(F.col("day").isin(days)).withColumn("minute", minute)
        changed = known.join(touched, ["day", "key", "minute"], "left_semi")
        runs_in_minutes(changed).write.mode("overwrite").parquet(f"{runs}/batch={batch_id}")

    decoded = decode_complete_visits(with_payload(accepted.where(F.col("key").isNotNull())))
    steps = decoded.select("key", "location", "timestamp", "partition", "offset", F.to_date("timestamp").alias("day"))
    writer = steps.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_stays(spark: SparkSession, target: str) -> DataFrame:
    """``key, location, first_seen, last_seen, messages`` of every stay so far."""
    runs = spark.read.schema(f"{RUNS}, batch bigint").parquet(f"{target}/runs")
    newest = F.max("batch").over(Window.partitionBy(*MINUTE))
    return join_runs(runs.withColumn("newest", newest).where("batch = newest"))
