"""Batch jobs of the strict validator over the input topic.

Each job reads the retained ``visit-events`` records and the opening hours
from a folder of tables and returns a DataFrame. Jobs that must leave results
behind (outputs, audit table) write them to a fresh folder under the shared
checkpoint folder and return what was written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import diagnostics, reports
from turnstile.operators import visits as ops
from turnstile.plans.inputs import (
    HOURS_RANGES_SQL,
    RECORD_FIELDS_SQL,
    STRICT_VISITS_SQL,
    fields_sql,
    is_valid_time_sql,
    json_message_sql,
    open_sql,
    opening_hours,
    time_ns_sql,
    timetable_index,
    trim_sql,
    visit_events,
    visit_records,
)
from turnstile.session import new_work_folder
from turnstile.sources.outputs import read_routed, write_routed
from turnstile.sources.topics import DEAD_LETTER_TOPIC


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return ops.validate_visits(ops.parse_visits(visit_events(spark, folder)), timetable_index(spark, folder))


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.route_visits(_validated(spark, folder))


def parse_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Input records as typed visits with their claimed status, untouched."""
    parsed = ops.parse_visits(visit_events(spark, folder))
    return parsed.select("partition", "offset", "key", "location", "time", "status")


def validate_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Input visits with the status recomputed from the opening hours."""
    return _validated(spark, folder).select("partition", "offset", "key", "location", "time", "status")


def route_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Validated visits with the output topic each one is routed to."""
    return _routed(spark, folder).select(
        "partition", "offset", "key", "location", "time", "status", "topic"
    )


def visits_outside_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter view of the input: visits outside opening hours."""
    routed = _routed(spark, folder).where(F.col("topic") == DEAD_LETTER_TOPIC)
    return routed.select("partition", "offset", "key", "location", "time", "status")


def audit_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One audit line per routed visit, written to its own table."""
    audit = ops.audit_visits(_routed(spark, folder)).select("partition", "offset", "topic", "line")
    target = new_work_folder(spark, "audit")
    audit.write.parquet(target)
    return spark.read.schema(audit.schema).parquet(target)


def encode_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Routed visits as JSON messages keyed by the original record key."""
    return ops.encode_visits(_routed(spark, folder)).select("partition", "offset", "topic", "key", "value")


def status_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose claimed status differs from the recomputed one."""
    parsed = ops.parse_visits(visit_events(spark, folder)).withColumnRenamed("status", "claimed")
    validated = ops.validate_visits(parsed, timetable_index(spark, folder))
    return diagnostics.status_corrections(validated).select(
        "partition", "offset", "key", "location", "time", "claimed", "status"
    )


def reject_rate_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location text, the records and the share rejected."""
    return reports.reject_rate_by_location(_validated(spark, folder))


def routing_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected visits per hour of the visit time."""
    return reports.routing_counts_by_hour(_validated(spark, folder))


def reject_counts_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device key, the records and how many are rejected."""
    return reports.reject_counts_by_device(_validated(spark, folder))


def _unknown(spark: SparkSession, folder: str) -> DataFrame:
    visits = ops.require_valid_time(ops.parse_visits(visit_events(spark, folder)))
    return diagnostics.unknown_locations(visits, opening_hours(spark, folder))


def unknown_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts per location text that the timetable does not know."""
    return _unknown(spark, folder)


def near_miss_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown locations paired with known names of the same normal form."""
    return diagnostics.near_miss_locations(_unknown(spark, folder), opening_hours(spark, folder))


def strict_lenient_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Input records on which the strict and lenient validators disagree."""
    found = diagnostics.strict_lenient_disagreements(visit_events(spark, folder), timetable_index(spark, folder))
    return found.select("partition", "offset", "key", "value", "strict_status", "lenient_status")


def malformed_visit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both topics on which the strict validator would stop."""
    found = diagnostics.malformed_records(visit_records(spark, folder))
    return found.select("topic", "partition", "offset", "key", "reason")


def duplicate_visit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once to an input topic."""
    return diagnostics.duplicate_records(visit_records(spark, folder))


def late_visit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both input topics that arrived after later-stamped ones.

    A record is late when a record with a lower offset in the same topic
    partition carries a later broker timestamp. Such records are the ones a
    window re-run by broker time (see ``backfill_visit_window``) picks up
    although they were delivered long after the window's other records.
    """
    late = diagnostics.late_records(visit_records(spark, folder))
    return late.select(
        "topic", "partition", "offset", "key", "timestamp", "latest_before", "late_by_us"
    )


def validate_lines_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of both topics validated leniently, never failing."""
    checked = ops.validate_lines_lenient(visit_records(spark, folder), timetable_index(spark, folder))
    return checked.select("topic", "partition", "offset", "key", "location", "time", "status")


def _messages(routed: DataFrame) -> DataFrame:
    return ops.encode_visits(routed).select("topic", "key", "value")


def visit_status_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and route the retained input as one batch into both outputs.

    The outputs are gzip-compressed, one folder per topic. A malformed record
    stops the job before anything is committed.
    """
    target = new_work_folder(spark, "visit-status-batch")
    write_routed(_messages(_routed(spark, folder)), target)
    return read_routed(spark, target)


def _timestamp(value: datetime | str):
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def backfill_visit_window(
    spark: SparkSession,
    folder: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Re-run validation and routing for records with ``start <= timestamp < end``.

    Late records count by their own broker timestamp. A bound that is not given
    does not limit. Results are written to both outputs (gzip) in a fresh folder
    and returned.
    """
    window = visit_events(spark, folder)
    if start is not None:
        window = window.where(F.col("timestamp") >= _timestamp(start))
    if end is not None:
        window = window.where(F.col("timestamp") < _timestamp(end))
    routed = ops.strict_visits(window, timetable_index(spark, folder))
    target = new_work_folder(spark, "backfill")
    write_routed(_messages(routed), target)
    return read_routed(spark, target)


# DuckDB SQL stating what each job above returns; see ``plans.inputs``.

PARSED_VISITS_SQL = f"""WITH {RECORD_FIELDS_SQL}
SELECT partition, "offset", key, f[1] AS location, f[2] AS time, f[3] AS status
FROM record_fields
WHERE topic = 'visit-events'
  AND CASE WHEN value IS NULL OR len(f) < 3 THEN error('malformed visit record') ELSE true END"""

VALIDATED_VISITS_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT partition, "offset", key, location, time, status FROM routed_visits"""

ROUTED_VISITS_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT partition, "offset", key, location, time, status, out_topic AS topic FROM routed_visits"""

VISITS_OUTSIDE_HOURS_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT partition, "offset", key, location, time, 'NOK' AS status
FROM routed_visits WHERE status <> 'OK'"""

AUDIT_LINES_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT partition, "offset", out_topic AS topic,
       CASE WHEN out_topic = 'trip-steps' THEN 'OK >> ' ELSE 'NOK >> ' END
       || location || ',' || time || ',' || status AS line
FROM routed_visits"""

ENCODED_VISITS_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT partition, "offset", out_topic AS topic, key, {json_message_sql('location', 'time', 'status')} AS value
FROM routed_visits"""

STATUS_CORRECTIONS_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT partition, "offset", key, location, time, claimed, status
FROM routed_visits WHERE claimed IS DISTINCT FROM status"""

REJECT_RATE_BY_LOCATION_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT location, count(*) AS records, count(*) FILTER (WHERE status <> 'OK') AS rejected,
       CAST(count(*) FILTER (WHERE status <> 'OK') AS DOUBLE) / count(*) AS reject_share
FROM routed_visits GROUP BY location"""

ROUTING_COUNTS_BY_HOUR_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT CAST(substr(time, 1, 2) AS INTEGER) AS hour,
       count(*) FILTER (WHERE status = 'OK') AS accepted,
       count(*) FILTER (WHERE status <> 'OK') AS rejected
FROM routed_visits GROUP BY 1"""

REJECT_COUNTS_BY_DEVICE_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT key, count(*) AS records, count(*) FILTER (WHERE status <> 'OK') AS rejected
FROM routed_visits WHERE key IS NOT NULL GROUP BY key"""

UNKNOWN_LOCATIONS_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT location, count(*) AS records
FROM strict_visits s
WHERE NOT EXISTS (SELECT 1 FROM opening_hours o WHERE o.location = s.location)
GROUP BY location"""


def _normal_name_sql(text: str) -> str:
    unquoted = f"regexp_replace({trim_sql(text)}, '(?s)^\"(.*)\"$', '\\1')"
    return f"regexp_replace(lower(nfc_normalize({unquoted})), ' +', ' ', 'g')"


NEAR_MISS_LOCATIONS_SQL = f"""WITH {STRICT_VISITS_SQL},
unknown AS (
  SELECT location, count(*) AS records FROM strict_visits s
  WHERE NOT EXISTS (SELECT 1 FROM opening_hours o WHERE o.location = s.location)
  GROUP BY location
),
known AS (SELECT DISTINCT location FROM opening_hours)
SELECT u.location, k.location AS candidate, u.records
FROM unknown u JOIN known k ON {_normal_name_sql('u.location')} = {_normal_name_sql('k.location')}"""

STRICT_LENIENT_DISAGREEMENTS_SQL = f"""WITH {STRICT_VISITS_SQL},
trimmed AS (
  SELECT *, {trim_sql('location')} AS loc, {time_ns_sql(trim_sql('time'))} AS tim_ns
  FROM routed_visits
),
both_verdicts AS (
  SELECT t.partition, t."offset", t.key, t.value, t.status AS strict_status,
         CASE WHEN {open_sql('t.loc', 't.tim_ns')} THEN 'OK' ELSE 'KO' END AS lenient_status
  FROM trimmed t
)
SELECT * FROM both_verdicts WHERE (strict_status = 'OK') <> (lenient_status = 'OK')"""

MALFORMED_VISIT_RECORDS_SQL = f"""WITH {RECORD_FIELDS_SQL}
SELECT topic, partition, "offset", key,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN len(f) < 3 THEN 'too_few_fields'
            ELSE 'bad_time' END AS reason
FROM record_fields
WHERE value IS NULL OR len(f) < 3 OR NOT {is_valid_time_sql('f[2]')}"""

DUPLICATE_VISIT_RECORDS_SQL = """SELECT topic, key, value, count(*) AS copies,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM visit_records GROUP BY topic, key, value HAVING count(*) >= 2"""


def lenient_sql(source: str) -> str:
    """DuckDB SQL for lenient verdicts over the rows of ``source``."""
    return f"""{HOURS_RANGES_SQL},
lenient_split AS (
  SELECT *, {trim_sql('f[1]')} AS loc, {trim_sql('f[2]')} AS tim
  FROM (SELECT *, {fields_sql('value')} AS f FROM {source})
),
lenient_fields AS (
  SELECT *, coalesce(value IS NOT NULL AND len(f) >= 2 AND {is_valid_time_sql('tim')}, false) AS well_formed
  FROM lenient_split
),
lenient_ns AS (
  SELECT *, CASE WHEN well_formed THEN {time_ns_sql('tim')} END AS tim_ns FROM lenient_fields
),
lenient AS (
  SELECT l.*,
         CASE WHEN l.well_formed THEN l.loc ELSE 'Invalid' END AS location,
         CASE WHEN l.well_formed THEN l.tim ELSE 'Invalid' END AS time,
         CASE WHEN l.well_formed AND {open_sql('l.loc', 'l.tim_ns')} THEN 'OK' ELSE 'KO' END AS status
  FROM lenient_ns l
)"""


LENIENT_VERDICTS_SQL = f"""WITH {lenient_sql('visit_records')}
SELECT topic, partition, "offset", key, location, time, status FROM lenient"""

ROUTED_MESSAGES_SQL = f"""WITH {STRICT_VISITS_SQL}
SELECT out_topic AS topic, key, {json_message_sql('location', 'time', 'status')} AS value
FROM routed_visits"""

LATE_VISIT_RECORDS_SQL = """WITH prior AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM visit_records
)
SELECT topic, partition, "offset", key, timestamp, latest_before,
       date_diff('microsecond', timestamp, latest_before) AS late_by_us
FROM prior WHERE timestamp < latest_before"""
