"""A table of where each device was last seen, kept up to date by a stream.

The stream's state holds the latest message of every key, so messages may arrive
in any order and in any batches. Each micro-batch writes the keys it changed to a
folder of its own, which a replay of the batch replaces as a whole. The table is
the latest entry of each key over these folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.operators.trips import decode_complete_visits

ENTRY = "struct<timestamp:timestamp_ntz,partition:int,offset:bigint,location:string,time:string>"
TABLE = f"key string, latest {ENTRY}"


def start_last_seen_stream(
    accepted: DataFrame, target: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the accepted visits and keep the latest of each key under ``target``.

    Messages without a key are left out. A value that is not a whole visit
    message stops the query.
    """
    accepted.sparkSession.createDataFrame([], TABLE).write.mode("ignore").parquet(f"{target}/batch=-1")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    decoded = decode_complete_visits(accepted.where(F.col("key").isNotNull()), tombstones=True)
    entry = F.struct("timestamp", "partition", "offset", "location", "time").cast(ENTRY)
    writer = decoded.groupBy("key").agg(F.max(entry).alias("latest")).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_last_seen(spark: SparkSession, target: str) -> DataFrame:
    """``key, location, time, seen`` for every key whose latest message has a value."""
    entries = spark.read.schema(TABLE).parquet(target)
    latest = entries.groupBy("key").agg(F.max("latest").alias("latest")).where("latest.location is not null")
    return latest.select("key", "latest.location", "latest.time", F.col("latest.timestamp").alias("seen"))
