"""The tables every job starts from, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators.timetable import build_timetable, index_timetable, written_timetable
from turnstile.session import new_work_folder
from turnstile.sources.tables import (
    OPENING_HOURS,
    ROUTED_MESSAGES,
    VISIT_FILES,
    VISIT_RECORDS,
    read_table,
    table_path,
)
from turnstile.sources.topics import INPUT_TOPIC, read_topic, spread


def opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The opening-hours table of the folder."""
    return read_table(spark, folder, OPENING_HOURS)


def timetable_index(spark: SparkSession, folder: str) -> DataFrame:
    """The per-location lookup built from the current opening hours.

    It is written to a work folder of its own, so a job or stream keeps the hours
    it began with, and a later job never meets the hours of an earlier one.
    """
    return snapshot(index_timetable(build_timetable(opening_hours(spark, folder))))


def written_hours_index(spark: SparkSession, folder: str) -> DataFrame:
    """The same lookup with the hours as written, past midnight where they say so."""
    return snapshot(index_timetable(written_timetable(opening_hours(spark, folder))))


def snapshot(table: DataFrame, name: str = "timetable") -> DataFrame:
    """``table`` as it is now, written to a new work folder and read back."""
    folder = new_work_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def visit_records(spark: SparkSession, folder: str, topic: str | list[str] | None = None) -> DataFrame:
    """Records of the input topics, spread over the cores when read from few splits."""
    return spread(read_topic(spark, table_path(folder, VISIT_RECORDS), topic))


def visit_events(spark: SparkSession, folder: str) -> DataFrame:
    """The retained records of the input topic."""
    return visit_records(spark, folder, INPUT_TOPIC)


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The output-topic records of the folder."""
    return read_table(spark, folder, ROUTED_MESSAGES)


def visit_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered landing files of the folder, one row per file."""
    return read_table(spark, folder, VISIT_FILES)


# DuckDB SQL over the same tables, registered as views under their table
# names, states what each job returns; the tests compare the two. The fragments
# below are the shared parts: the valid-time pattern as a full match, the
# time of day in nanoseconds, the opening-hours ranges and the input visits.

# A whole valid time of day: HH:MM, HH:MM:SS or HH:MM:SS. with 0-9 digits.
VALID_TIME_REGEX = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{0,9})?)?"


TIME_PARTS_REGEX = r"^(\d\d):(\d\d)(:(\d\d)(\.(\d*))?)?$"


def time_ns_sql(text: str) -> str:
    """SQL for the nanoseconds since midnight of a valid time."""
    return f"""(SELECT (TRY_CAST(p.h AS BIGINT) * 3600 + TRY_CAST(p.m AS BIGINT) * 60
              + COALESCE(TRY_CAST(NULLIF(p.s, '') AS BIGINT), 0)) * 1000000000
              + TRY_CAST(rpad(p.f, 9, '0') AS BIGINT)
       FROM (SELECT regexp_extract({text}, '{TIME_PARTS_REGEX}', ['h', 'm', 'x', 's', 'y', 'f']) AS p))"""


def is_valid_time_sql(text: str) -> str:
    """SQL that is true when the text is a whole valid time of day."""
    return f"coalesce(regexp_full_match({text}, '{VALID_TIME_REGEX}'), false)"


HOURS_RANGES_SQL = f"""hours_ranges AS (
  SELECT DISTINCT location,
         {time_ns_sql('opens')} AS start_ns,
         CASE WHEN closes = '00:15' THEN 86340000000000 ELSE {time_ns_sql('closes')} END AS end_ns
  FROM opening_hours
  WHERE CASE WHEN {is_valid_time_sql('opens')} AND {is_valid_time_sql('closes')} THEN true
             ELSE error('invalid opening-hours bound') END
)"""


def open_sql(location: str, time_ns: str) -> str:
    """SQL that is true when some range of exactly this location holds the time.

    ``location`` and ``time_ns`` must be qualified columns of the outer row.
    """
    return (
        f"EXISTS (SELECT 1 FROM hours_ranges h WHERE h.location = {location}"
        f" AND {time_ns} BETWEEN h.start_ns AND h.end_ns)"
    )


def fields_sql(value: str) -> str:
    """SQL for the comma-separated fields, trailing empty fields dropped."""
    return f"string_split(regexp_replace({value}, ',+$', ''), ',')"


RECORD_FIELDS_SQL = f"""record_fields AS (
  SELECT *, {fields_sql('value')} AS f FROM visit_records
)"""

STRICT_VISITS_SQL = f"""{HOURS_RANGES_SQL},
{RECORD_FIELDS_SQL},
strict_visits AS (
  SELECT key, value, topic, partition, "offset", timestamp,
         f[1] AS location, f[2] AS time, f[3] AS claimed, {time_ns_sql('f[2]')} AS time_ns
  FROM record_fields
  WHERE topic = 'visit-events'
    AND CASE WHEN value IS NULL OR len(f) < 3 OR NOT {is_valid_time_sql('f[2]')}
             THEN error('malformed visit record') ELSE true END
),
judged_visits AS (
  SELECT s.*, CASE WHEN {open_sql('s.location', 's.time_ns')} THEN 'OK' ELSE 'NOK' END AS status
  FROM strict_visits s
),
routed_visits AS (
  SELECT *, CASE WHEN status = 'OK' THEN 'trip-steps' ELSE 'trip-dlq' END AS out_topic
  FROM judged_visits
)"""


def trim_sql(text: str) -> str:
    """SQL for the text with U+0000 to U+0020 removed at both ends."""
    return f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def json_message_sql(location: str, time: str, status: str) -> str:
    """SQL for the compact JSON message of a visit."""
    return f"CAST(json_object('location', {location}, 'time', {time}, 'status', {status}) AS VARCHAR)"
