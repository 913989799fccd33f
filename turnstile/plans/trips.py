"""Jobs that follow visits beyond the validator: trips, losses, late openings and misspelt places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import presence
from turnstile.operators import trips as ops
from turnstile.operators.repair import closest_names, repair_visits
from turnstile.operators.timetable import mark_open
from turnstile.operators.visits import REJECTED, parse_visits, require_valid_time, validate_visits
from turnstile.functions.times import time_of_day_ns
from turnstile.plans.inputs import (
    RECORD_FIELDS_SQL,
    STRICT_VISITS_SQL,
    is_valid_time_sql,
    opening_hours,
    routed_messages,
    snapshot,
    time_ns_sql,
    timetable_index,
    visit_events,
    written_hours_index,
)
from turnstile.plans.messages import DECODED_SQL
from turnstile.sources.topics import ACCEPTED_TOPIC


def trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How often devices move from one place to another within a day."""
    return ops.trip_flows(routed_messages(spark, folder).where(F.col("topic") == ACCEPTED_TOPIC))


def reconcile_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that were lost on the way to the outputs, or emitted too often."""
    return ops.reconcile_outputs(visit_events(spark, folder), routed_messages(spark, folder))


def visits_lost_at_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected visits that the hours as written, running past midnight, would accept."""
    judged = validate_visits(parse_visits(visit_events(spark, folder)), timetable_index(spark, folder))
    rejected = judged.where(F.col("status") == REJECTED).withColumn("_time_ns", time_of_day_ns("time", validated=True))
    looked_up = mark_open(rejected, written_hours_index(spark, folder), "location", "_time_ns")
    return looked_up.where("_open").select("partition", "offset", "key", "location", "time")


def repair_misspelt_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits at unknown places that are one or two typing errors from a known one, judged again there."""
    visits = require_valid_time(parse_visits(visit_events(spark, folder)))
    names = opening_hours(spark, folder).select(F.col("location").alias("name"))
    corrections = snapshot(closest_names(visits.select(F.col("location").alias("text")), names), "place-corrections")
    return repair_visits(visits, corrections, timetable_index(spark, folder)).select(
        "partition", "offset", "key", "location", "time", "corrected", "status"
    )


def peak_presence_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices were at each place at once at the busiest moment of each day."""
    return presence.peak_presence(routed_messages(spark, folder).where(F.col("topic") == ACCEPTED_TOPIC))


def suggest_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """An opening range for every place, from the statuses that visits claim."""
    return presence.suggest_opening_hours(visit_events(spark, folder))


# DuckDB SQL stating what each job above returns.

PEAK_PRESENCE_SQL = f"""WITH {DECODED_SQL},
steps AS (
  SELECT DISTINCT key, CAST(timestamp AS DATE) AS day, location, {time_ns_sql('time')} AS ns
  FROM decoded
  WHERE topic = 'trip-steps' AND key IS NOT NULL AND value IS NOT NULL AND value <> '' AND checked IS NOT NULL
    AND CASE WHEN {is_valid_time_sql('time')} THEN true ELSE error('invalid time') END
),
times AS (
  SELECT key, day, ns, lead(ns) OVER (PARTITION BY key, day ORDER BY ns) AS until
  FROM (SELECT DISTINCT key, day, ns FROM steps)
),
stays AS (SELECT * FROM steps JOIN times USING (key, day, ns)),
present AS (
  SELECT a.day, a.location, a.ns, count(DISTINCT b.key) AS devices
  FROM (SELECT DISTINCT day, location, ns FROM steps) a
  JOIN stays b ON a.day = b.day AND a.location = b.location AND b.ns <= a.ns AND (b.until IS NULL OR a.ns < b.until)
  GROUP BY ALL
)
SELECT day, location, max(devices) AS peak, arg_max(ns, (devices, -ns)) AS peak_ns FROM present GROUP BY ALL"""

SUGGESTED_HOURS_SQL = f"""WITH {STRICT_VISITS_SQL},
claims AS (SELECT location, time_ns, claimed FROM strict_visits WHERE claimed IN ('OK', 'NOK')),
ends AS (SELECT DISTINCT location, time_ns FROM claims WHERE claimed = 'OK'),
ranges AS (
  SELECT a.location, a.time_ns AS start_ns, b.time_ns AS end_ns
  FROM ends a JOIN ends b ON a.location = b.location AND a.time_ns <= b.time_ns
),
scored AS (
  SELECT r.location, start_ns, end_ns, count(*) AS claims,
         count_if((claimed = 'OK') = (time_ns BETWEEN start_ns AND end_ns)) AS agreeing
  FROM ranges r JOIN claims c ON c.location = r.location GROUP BY ALL
)
SELECT location, start_ns, end_ns, agreeing, claims FROM scored
QUALIFY row_number() OVER (PARTITION BY location ORDER BY agreeing DESC, start_ns, end_ns) = 1"""

TRIP_FLOWS_SQL = f"""WITH {DECODED_SQL},
steps AS (
  SELECT DISTINCT key, CAST(timestamp AS DATE) AS day, location, {time_ns_sql('time')} AS time_ns
  FROM decoded
  WHERE topic = 'trip-steps' AND key IS NOT NULL AND value IS NOT NULL AND value <> '' AND checked IS NOT NULL
    AND CASE WHEN {is_valid_time_sql('time')} THEN true ELSE error('invalid time') END
),
pairs AS (
  SELECT key, location AS origin, lead(location) OVER (PARTITION BY key, day ORDER BY time_ns, location) AS destination
  FROM steps
)
SELECT origin, destination, count(*) AS moves, count(DISTINCT key) AS devices
FROM pairs WHERE origin <> destination GROUP BY origin, destination"""

RECONCILED_OUTPUTS_SQL = f"""WITH {RECORD_FIELDS_SQL}, {DECODED_SQL},
received AS (
  SELECT key, f[1] AS location, f[2] AS time, count(*) AS records FROM record_fields
  WHERE topic = 'visit-events' AND value IS NOT NULL AND len(f) >= 3 AND {is_valid_time_sql('f[2]')}
  GROUP BY ALL
),
sent AS (
  SELECT key, location, time, count(*) AS messages FROM decoded
  WHERE value IS NOT NULL AND value <> '' AND checked IS NOT NULL GROUP BY ALL
)
SELECT coalesce(r.key, s.key) AS key, coalesce(r.location, s.location) AS location, coalesce(r.time, s.time) AS time,
       coalesce(records, 0) AS records, coalesce(messages, 0) AS messages
FROM received r FULL JOIN sent s
  ON r.location = s.location AND r.time = s.time AND coalesce('k' || r.key, '') = coalesce('k' || s.key, '')
WHERE coalesce(records, 0) <> coalesce(messages, 0)"""

VISITS_LOST_AT_MIDNIGHT_SQL = f"""WITH {STRICT_VISITS_SQL},
written AS (
  SELECT location, {time_ns_sql('opens')} AS opens_ns, {time_ns_sql('closes')} AS closes_ns FROM opening_hours
)
SELECT v.partition, v."offset", v.key, v.location, v.time
FROM judged_visits v
WHERE v.status = 'NOK' AND EXISTS (
  SELECT 1 FROM written w WHERE w.location = v.location
    AND (v.time_ns BETWEEN w.opens_ns AND w.closes_ns
         OR (w.closes_ns < w.opens_ns AND (v.time_ns >= w.opens_ns OR v.time_ns <= w.closes_ns))))"""
