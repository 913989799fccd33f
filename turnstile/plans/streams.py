"""Streaming jobs over the topic tables.

Each job follows a topic of a folder of record tables as a stream, runs until
everything available is processed, and returns what its outputs then hold.
Outputs and checkpoints go to a fresh folder under the shared checkpoint
folder; starting the same stream again on that checkpoint resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.plans.inputs import STRICT_VISITS_SQL, timetable_index
from turnstile.plans.messages import DECODED_SQL
from turnstile.plans.visits import ROUTED_MESSAGES_SQL, lenient_sql
from turnstile.session import folder_exists, new_work_folder
from turnstile.sources.outputs import read_routed
from turnstile.sources.tables import ROUTED_MESSAGES, VISIT_RECORDS, stream_path
from turnstile.sources.topics import (
    ACCEPTED_TOPIC,
    DEAD_LETTER_TOPIC,
    IMPORT_TOPIC,
    INPUT_TOPIC,
    publish_events,
    read_topic_stream,
)
from turnstile.streaming.last_seen import read_last_seen, start_last_seen_stream
from turnstile.streaming.stays import read_stays, start_stays_stream
from turnstile.streaming.visit_stream import (
    DEAD_LETTER_SCHEMA,
    LENIENT_VERDICT_SCHEMA,
    start_dead_letter_decoder,
    start_deduplicated_stream,
    start_lenient_stream,
    start_table_stream,
    start_visit_status_stream,
)


def run_visit_status_stream(
    spark: SparkSession,
    source: str,
    index: DataFrame,
    work: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the validator stream over a topic folder until it has caught up.

    Outputs go to ``<work>/outputs``, audit lines to ``<work>/audit`` and the
    offsets of each micro-batch to ``<work>/ranges``, with progress in ``<work>/checkpoint``: calling this again with the same
    ``work`` folder after more records arrive resumes where it stopped.
    Returns what the outputs hold.
    """
    records = read_topic_stream(spark, source, INPUT_TOPIC, max_files_per_trigger=max_files_per_trigger)
    query = start_visit_status_stream(
        records,
        index,
        f"{work}/outputs",
        f"{work}/checkpoint",
        audit_target=f"{work}/audit",
        ranges_target=f"{work}/ranges",
        query_name=None,
    )
    query.awaitTermination()
    return read_routed(spark, f"{work}/outputs", missing_ok=True)


def start_on_live_topics(
    spark: SparkSession, lines: DataFrame, topic: str, outputs: str, index: DataFrame, work: str
) -> DataFrame:
    """Start the validator on a topic and outputs that are in use already.

    ``lines`` are appended to the topic folder, and every record in it, old or
    new, is validated into the outputs, beside the messages they hold. Progress is
    kept in the ``work`` folder. Starting again with the same folder goes on where
    the first start stopped and appends no line twice.
    """
    deployment = work.rstrip("/").rsplit("/", 1)[-1]
    checkpoint = f"{work}/checkpoint"
    # The stream starts only after all lines were appended, so its checkpoint proves that they were.
    if not folder_exists(spark, checkpoint):
        publish_events(lines, topic, load=deployment)
    query = start_visit_status_stream(
        read_topic_stream(spark, topic, INPUT_TOPIC), index, outputs, checkpoint, deployment=deployment, query_name=None
    )
    query.awaitTermination()
    return read_routed(spark, outputs)


def visit_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The validator service: input topic in, two gzip outputs and audit out."""
    work = new_work_folder(spark, "visit-status-stream")
    source = stream_path(spark, folder, VISIT_RECORDS)
    return run_visit_status_stream(spark, source, timetable_index(spark, folder), work)


def read_visit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Everything read from the input topic by a stream subscribed to it."""
    work = new_work_folder(spark, "visit-events-capture")
    records = read_topic_stream(spark, stream_path(spark, folder, VISIT_RECORDS), INPUT_TOPIC)
    rows = records.select("key", "value", "topic", "partition", "offset", "timestamp")
    start_table_stream(rows, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{work}/table")


def decode_dead_letter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter topic followed as a stream into a typed visit table."""
    work = new_work_folder(spark, "dead-letters")
    messages = read_topic_stream(spark, stream_path(spark, folder, ROUTED_MESSAGES), DEAD_LETTER_TOPIC)
    query = start_dead_letter_decoder(messages, f"{work}/table", f"{work}/checkpoint", query_name=None)
    query.awaitTermination()
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(f"{work}/table")


def lenient_import_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The partner-feed topic validated leniently as a stream."""
    work = new_work_folder(spark, "lenient-imports")
    records = read_topic_stream(spark, stream_path(spark, folder, VISIT_RECORDS), IMPORT_TOPIC)
    query = start_lenient_stream(
        records, timetable_index(spark, folder), f"{work}/table", f"{work}/checkpoint", query_name=None
    )
    query.awaitTermination()
    return spark.read.schema(LENIENT_VERDICT_SCHEMA).parquet(f"{work}/table")


def last_seen_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each device was last seen, by following the accepted visits as a stream."""
    work = new_work_folder(spark, "last-seen")
    accepted = read_topic_stream(spark, stream_path(spark, folder, ROUTED_MESSAGES), ACCEPTED_TOPIC)
    start_last_seen_stream(accepted, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return read_last_seen(spark, f"{work}/table")


def device_stays_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Where each device was, from when to when, by following the accepted visits as a stream."""
    work = new_work_folder(spark, "device-stays")
    accepted = read_topic_stream(spark, stream_path(spark, folder, ROUTED_MESSAGES), ACCEPTED_TOPIC)
    start_stays_stream(accepted, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return read_stays(spark, f"{work}/table")


def deduplicated_visit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The validator as a stream that lets a visit which a device sends again through only once."""
    work = new_work_folder(spark, "deduplicated-visits")
    records = read_topic_stream(spark, stream_path(spark, folder, VISIT_RECORDS), INPUT_TOPIC)
    index = timetable_index(spark, folder)
    start_deduplicated_stream(records, index, f"{work}/outputs", f"{work}/checkpoint").awaitTermination()
    written = spark.read.schema("day date, key string, location string, time string, status string")
    return written.parquet(f"{work}/outputs").select("day", "key", "location", "time", "status")


# DuckDB SQL stating what each job above returns.

DEDUPLICATED_VISITS_SQL = f"""WITH {STRICT_VISITS_SQL},
visits AS (SELECT CAST(timestamp AS DATE) AS day, key, location, time, status FROM judged_visits)
SELECT DISTINCT * FROM visits WHERE key IS NOT NULL
UNION ALL SELECT * FROM visits WHERE key IS NULL"""

LAST_SEEN_PLACES_SQL = f"""WITH {DECODED_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS place
  FROM decoded WHERE topic = 'trip-steps' AND key IS NOT NULL
)
SELECT key, location, time, timestamp AS seen FROM ranked
WHERE place = 1 AND value IS NOT NULL AND value <> '' AND checked IS NOT NULL"""

DEVICE_STAYS_SQL = f"""WITH {DECODED_SQL},
steps AS (
  SELECT *, CASE WHEN location = lag(location) OVER trip AND timestamp < lag(timestamp) OVER trip + INTERVAL 4 HOURS
                 THEN 0 ELSE 1 END AS begins
  FROM decoded WHERE topic = 'trip-steps' AND key IS NOT NULL AND value <> '' AND checked IS NOT NULL
  WINDOW trip AS (PARTITION BY key ORDER BY timestamp, partition, "offset")
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS stay FROM steps
)
SELECT key, location, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS messages
FROM numbered GROUP BY key, stay, location"""

STREAMED_MESSAGES_SQL = ROUTED_MESSAGES_SQL

CAPTURED_VISIT_EVENTS_SQL = """SELECT key, value, topic, partition, "offset", timestamp
FROM visit_records WHERE topic = 'visit-events'"""

DECODED_DEAD_LETTERS_SQL = """SELECT partition, "offset", key, timestamp,
       CASE WHEN value IS NULL OR value = '' THEN NULL
            WHEN json_type(value) <> 'OBJECT' THEN error('message is not a JSON object')
            WHEN len(list_filter(json_keys(value), lambda k: k NOT IN ('location', 'time', 'status'))) > 0
              THEN error('message has an unknown field')
            ELSE json_extract_string(value, '$.location') END AS location,
       json_extract_string(value, '$.time') AS time,
       json_extract_string(value, '$.status') AS status
FROM routed_messages WHERE topic = 'trip-dlq'"""

LENIENT_IMPORTS_SQL = f"""WITH {lenient_sql("(SELECT * FROM visit_records WHERE topic = 'visit-imports')")}
SELECT partition, "offset", key, location, time, status,
       CASE WHEN status = 'OK' THEN 'trip-steps' ELSE 'trip-dlq' END AS topic
FROM lenient"""
