"""Jobs over the output topics of an earlier deployment.

The input is the ``routed_messages`` table: records of ``trip-steps`` and
``trip-dlq`` with JSON visit messages, tombstones (null values) and repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import messages as ops
from turnstile.operators import reports
from turnstile.plans.inputs import (
    HOURS_RANGES_SQL,
    is_valid_time_sql,
    json_message_sql,
    open_sql,
    routed_messages,
    time_ns_sql,
    timetable_index,
)
from turnstile.session import new_work_folder, shared_folder
from turnstile.sources.outputs import read_routed, write_routed
from turnstile.sources.topics import ACCEPTED_TOPIC, DEAD_LETTER_TOPIC


def decode_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every output message decoded back into a typed visit."""
    decoded = ops.decode_visits(routed_messages(spark, folder))
    return decoded.select("topic", "partition", "offset", "key", "location", "time", "status")


def audit_from_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail rebuilt from the messages of both outputs."""
    return ops.audit_from_outputs(routed_messages(spark, folder))


def revalidate_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters that pass the current opening hours, re-emitted as accepted.

    The re-emitted messages are appended to ``trip-steps`` (gzip) in a fresh
    output folder. The result is checkpointed first, so the append and the
    returned rows come from one computation.
    """
    dead = routed_messages(spark, folder).where(F.col("topic") == DEAD_LETTER_TOPIC)
    shared_folder(spark)
    passing = ops.revalidate_dead_letters(dead, timetable_index(spark, folder)).select(
        "partition", "offset", "key", "value"
    ).checkpoint()
    write_routed(passing.withColumn("topic", F.lit(ACCEPTED_TOPIC)), new_work_folder(spark, "reemitted"))
    return passing


def stale_accepted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages that the current opening hours would send to dead letters.

    The counterpart of ``revalidate_dead_letters``: after hours change, these
    are the visits already accepted that would now be rejected.
    """
    accepted = routed_messages(spark, folder).where(F.col("topic") == ACCEPTED_TOPIC)
    stale = ops.stale_accepted(accepted, timetable_index(spark, folder))
    return stale.select("partition", "offset", "key", "location", "time", "status")


def output_messages_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and tombstones per broker day and output topic."""
    return reports.output_messages_by_day(routed_messages(spark, folder))


def write_routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Append routed messages to one gzip output per topic and read them back."""
    target = new_work_folder(spark, "routed")
    write_routed(routed_messages(spark, folder).select("topic", "key", "value"), target)
    return read_routed(spark, target)


# DuckDB SQL stating what each job above returns.

DECODED_SQL = """decoded AS (
  SELECT *,
         CASE WHEN value IS NULL OR value = '' THEN NULL
              WHEN json_type(value) <> 'OBJECT' THEN error('message is not a JSON object')
              WHEN len(list_filter(json_keys(value), lambda k: k NOT IN ('location', 'time', 'status'))) > 0
                THEN error('message has an unknown field')
              ELSE 1 END AS checked,
         json_extract_string(value, '$.location') AS location,
         json_extract_string(value, '$.time') AS time,
         json_extract_string(value, '$.status') AS status
  FROM routed_messages
)"""

DECODED_MESSAGES_SQL = f"""WITH {DECODED_SQL}
SELECT topic, partition, "offset", key, location, time, status FROM decoded
WHERE checked IS NOT NULL OR value IS NULL OR value = ''"""

AUDIT_FROM_OUTPUTS_SQL = f"""WITH {DECODED_SQL}
SELECT topic, partition, "offset",
       CASE WHEN topic = 'trip-steps' THEN 'OK >> ' ELSE 'NOK >> ' END
       || coalesce(location, 'null') || ',' || coalesce(time, 'null') || ',' || coalesce(status, 'null') AS line
FROM decoded WHERE value IS NOT NULL AND value <> '' AND checked IS NOT NULL"""

REEMITTED_DEAD_LETTERS_SQL = f"""WITH {HOURS_RANGES_SQL}, {DECODED_SQL},
dead AS (
  SELECT *, {time_ns_sql('time')} AS time_ns FROM decoded
  WHERE topic = 'trip-dlq' AND value IS NOT NULL AND value <> '' AND checked IS NOT NULL
    AND CASE WHEN {is_valid_time_sql('time')} THEN true ELSE error('invalid time') END
)
SELECT d.partition, d."offset", d.key, {json_message_sql('d.location', 'd.time', "'OK'")} AS value
FROM dead d WHERE {open_sql('d.location', 'd.time_ns')}"""

STALE_ACCEPTED_MESSAGES_SQL = f"""WITH {HOURS_RANGES_SQL}, {DECODED_SQL},
accepted AS (
  SELECT *, {time_ns_sql('time')} AS time_ns FROM decoded
  WHERE topic = 'trip-steps' AND value IS NOT NULL AND value <> '' AND checked IS NOT NULL
    AND CASE WHEN {is_valid_time_sql('time')} THEN true ELSE error('invalid time') END
)
SELECT a.partition, a."offset", a.key, a.location, a.time, a.status
FROM accepted a WHERE NOT {open_sql('a.location', 'a.time_ns')}"""

OUTPUT_MESSAGES_BY_DAY_SQL = """SELECT CAST(timestamp AS DATE) AS day, topic, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM routed_messages GROUP BY 1, 2"""

WRITTEN_MESSAGES_SQL = "SELECT topic, key, value FROM routed_messages"
