"""Structured Streaming jobs over the visit topics.

``start_visit_status_stream`` is the validator service: it follows the input
topic, validates and routes every record, and writes the JSON messages to the
two outputs and one audit line per routed row. It runs as a single streaming
query, so the input is read once and progress is committed once per
micro-batch in its checkpoint.

Each micro-batch is written to a folder of its own in the outputs
(``batch=<id>/topic=<t>``) and in the audit table, replacing that folder as a
whole. A batch replayed after a crash therefore replaces all of its own earlier
files, also when opening hours changed and a visit now goes to the other output.
Audit lines are derived from the messages just written, so no batch is kept in
memory. With a broker as the target the delivery is at least once, as with
any broker producer.

The other starters follow a topic and append typed rows to a table through the
file sink, which is exactly-once on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.messages import decoded_visit, encode_visit, message_check
from turnstile.operators import visits as ops
from turnstile.operators.timetable import estimated_index_bytes
from turnstile.sources.outputs import read_routed
from turnstile.sources.topics import spread

BATCH_COLUMN = "batch"

# Tables the lenient importer and the dead-letter decoder append to.
LENIENT_VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("time", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)
DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("time", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _replace_batch(df: DataFrame, target: str, batch: str, compression: str) -> str:
    """Write a micro-batch as its folder of ``target``, in place of an earlier attempt."""
    folder = f"{target}/{BATCH_COLUMN}={batch}"
    df.write.mode("overwrite").option("compression", compression).partitionBy("topic").parquet(folder)
    return folder


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per ``partition``, the ``first_offset``, ``last_offset`` and number of ``records``."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def read_offset_ranges(spark: SparkSession, target: str) -> DataFrame:
    """The offset ranges that a validator stream logged, one row per micro-batch and partition."""
    schema = "partition int, first_offset bigint, last_offset bigint, records bigint, batch_id bigint"
    ranges = spark.read.schema(schema).parquet(target)
    return ranges.select("batch_id", "partition", "first_offset", "last_offset", "records")


def start_visit_status_stream(
    records: DataFrame,
    index: DataFrame,
    target: str,
    checkpoint: str,
    *,
    audit_target: str | None = None,
    ranges_target: str | None = None,
    deployment: str | None = None,
    target_format: str = "parquet",
    target_options: dict[str, str] | None = None,
    trigger: dict | None = None,
    query_name: str | None = "visit-status",
    **join_options,
) -> StreamingQuery:
    """Validate and route a stream of raw records into the two outputs.

    ``records`` is a stream with ``key`` and ``value`` (see
    ``read_topic_stream``); ``index`` comes from ``index_timetable``. Outputs
    hold ``topic, key, value``: gzip-compressed Parquet under ``target``, or a
    broker when ``target_format`` is ``"kafka"``. A malformed record stops the
    query with an error.

    ``deployment`` names this stream in its outputs. Without it, batches are
    numbered alone, so only one stream may ever write to ``target``; a stream that
    joins outputs in use needs a name that no other one had. With
    ``ranges_target``, the offsets that each micro-batch took from every topic
    partition are logged there; ``records`` then also needs ``partition`` and
    ``offset``. ``trigger`` takes ``DataStreamWriter.trigger``
    arguments; the default processes what is available and stops.
    """

    join_options.setdefault("index_bytes", estimated_index_bytes(index))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{deployment}-{batch_id}" if deployment else str(batch_id)
        routed = ops.strict_visits(spread(batch), index, **join_options)
        messages = routed.select("topic", "key", encode_visit().alias("value"))
        if target_format == "kafka":
            (
                messages.write.format("kafka")
                .option("kafka.bootstrap.servers", target)
                .option("kafka.compression.type", "gzip")
                .options(**(target_options or {}))
                .save()
            )
        else:
            written = _replace_batch(messages, target, name, "gzip")
            messages = read_routed(batch.sparkSession, written, missing_ok=True)
        if audit_target:
            # Encoded just above, so there is nothing to check before decoding.
            visits = messages.select("topic", decoded_visit("value").alias("visit")).select("topic", "visit.*")
            _replace_batch(visits.select("topic", ops.audit_line().alias("line")), audit_target, name, "snappy")
        if ranges_target:
            offset_ranges(batch).write.mode("overwrite").parquet(f"{ranges_target}/batch_id={batch_id}")

    writer = (
        records.select("key", "value", *(["partition", "offset"] if ranges_target else [])).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def start_table_stream(
    rows: DataFrame,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    query_name: str | None = None,
    fmt: str = "parquet",
    by_topic: bool = False,
) -> StreamingQuery:
    """Append a stream of rows to a table through the exactly-once file sink.

    With ``by_topic`` each output topic is a gzip-compressed folder of its own.
    """
    writer = rows.writeStream.format(fmt).outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if by_topic:
        writer = writer.partitionBy("topic").option("compression", "gzip")
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start(target)


def start_lenient_stream(
    records: DataFrame,
    index: DataFrame,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    query_name: str | None = "lenient-imports",
    **join_options,
) -> StreamingQuery:
    """Validate partner records leniently and append each verdict to a table.

    Never fails on data: malformed records become the ``Invalid`` sentinel.
    Rows carry ``partition, offset, key, location, time, status, topic``,
    where ``topic`` is the output the verdict would be routed to.
    """
    checked = ops.validate_lines_lenient(records, index, **join_options)
    rows = checked.select(
        "partition", "offset", "key", "location", "time", "status",
        ops.output_topic("status").alias("topic"),
    )
    return start_table_stream(rows, target, checkpoint, trigger=trigger, query_name=query_name)


def start_dead_letter_decoder(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    query_name: str | None = "dead-letter-decoder",
) -> StreamingQuery:
    """Decode a stream of dead-letter messages into a typed table.

    Rows carry ``partition, offset, key, timestamp, location, time, status``.
    A null or empty value gives three nulls; a value that is not a visit
    message stops the query.
    """
    visit = decoded_visit("value")
    rows = messages.where(message_check("value")).select(
        "partition", "offset", "key", "timestamp",
        visit["location"].alias("location"),
        visit["time"].alias("time"),
        visit["status"].alias("status"),
    )
    return start_table_stream(rows, target, checkpoint, trigger=trigger, query_name=query_name)


def start_deduplicated_stream(
    records: DataFrame, index: DataFrame, target: str, checkpoint: str, *, trigger: dict | None = None, **join_options
) -> StreamingQuery:
    """Validate a stream of records, each visit of a device only once a day.

    Records equal in key, broker day, location and time are one visit, however late
    a repeat arrives; a record without a key is never a repeat. Rows carry ``day,
    key, location, time, status, topic``. The visits seen are kept as state for good,
    so a long-running service should keep it in RocksDB, on its executors' disks.
    """
    visits = ops.require_valid_time(ops.parse_visits(records)).select(
        F.to_date("timestamp").alias("day"), "key", "location", "time"
    )
    named = visits.where(F.col("key").isNotNull()).dropDuplicates()
    once = named.union(visits.where(F.col("key").isNull()))
    routed = ops.route_visits(ops.validate_visits(once, index, **join_options))
    return start_table_stream(routed, target, checkpoint, trigger=trigger, by_topic=True)
