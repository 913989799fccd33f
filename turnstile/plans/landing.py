"""Jobs over the landing folder of event files.

The input is the ``visit_files`` table, one row per delivered file with its
relative ``path`` and whole ``content``; ``sources.landing`` reads a real
folder into the same shape. Kiosk files live under ``landing/kiosk/`` and
partner files under ``landing/partner/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import diagnostics, reports
from turnstile.operators import visits as ops
from turnstile.plans.inputs import (
    HOURS_RANGES_SQL,
    fields_sql,
    is_valid_time_sql,
    json_message_sql,
    open_sql,
    time_ns_sql,
    timetable_index,
    trim_sql,
    visit_files,
)
from turnstile.plans.visits import lenient_sql
from turnstile.session import new_work_folder
from turnstile.sources.landing import file_lines, kept_lines, load_lines
from turnstile.sources.outputs import read_routed
from turnstile.sources.topics import INPUT_TOPIC, publish_events, read_topic, read_topic_stream
from turnstile.streaming.visit_stream import start_visit_status_stream

KIOSK_FOLDER = "landing/kiosk/"
PARTNER_FOLDER = "landing/partner/"


def under(folder: str, path: str = "path") -> Column:
    """True for paths inside a landing sub-folder, relative or absolute."""
    p = F.col(path)
    return p.startswith(folder) | p.contains("/" + folder)


def load_visit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every landing file, keep its non-blank trimmed lines and publish them.

    Lines are appended to a fresh ``visit-events`` topic folder with null keys;
    the result is what the topic then holds.
    """
    topic = new_work_folder(spark, "visit-events")
    publish_events(load_lines(visit_files(spark, folder)), topic, INPUT_TOPIC)
    return read_topic(spark, topic, INPUT_TOPIC).select("key", "value")


def file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, its lines, blank lines and kept lines."""
    return reports.file_line_counts(visit_files(spark, folder))


def malformed_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-file lines that would stop the strict validator, before loading."""
    kept = kept_lines(file_lines(visit_files(spark, folder)))
    found = kept.withColumn("reason", diagnostics.malformed_reason("value", nullable=False))
    return found.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def partner_files_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept line of the partner files, validated leniently."""
    partner = visit_files(spark, folder).where(under(PARTNER_FOLDER))
    checked = ops.validate_lines_lenient(load_lines(partner), timetable_index(spark, folder))
    return checked.select("location", "time", "status")


def startup_load_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Start-up: publish the kiosk files to the input topic, then validate it.

    The kiosk lines are appended to a fresh ``visit-events`` topic; the
    validation stream then routes every record of that topic into the two
    gzip outputs, with one audit line per routed row. The result is what the
    outputs hold once the stream has caught up.
    """
    work = new_work_folder(spark, "startup")
    kiosk = visit_files(spark, folder).where(under(KIOSK_FOLDER))
    publish_events(load_lines(kiosk), f"{work}/visit-events", INPUT_TOPIC)
    records = read_topic_stream(spark, f"{work}/visit-events", INPUT_TOPIC)
    query = start_visit_status_stream(
        records,
        timetable_index(spark, folder),
        f"{work}/outputs",
        f"{work}/checkpoint",
        audit_target=f"{work}/audit",
        query_name=None,
    )
    query.awaitTermination()
    return read_routed(spark, f"{work}/outputs", missing_ok=True)


# DuckDB SQL stating what each job above returns.

# Java whitespace: the characters a blank line may hold.
JAVA_WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"

_FILE_LINES_SQL = f"""file_text AS (
  SELECT path, content, regexp_replace(content, '^\\x{{FEFF}}', '') AS text FROM visit_files
),
file_split AS (
  SELECT path, content,
         CASE WHEN text = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS lines
  FROM file_text
),
numbered AS (
  SELECT path, content, lines, unnest(range(1, len(lines) + 1)) AS line_no FROM file_split
),
file_lines AS (
  SELECT path, content, line_no, lines[line_no] AS line,
         regexp_full_match(lines[line_no], '{JAVA_WHITESPACE_CLASS}*') AS blank
  FROM numbered
),
kept AS (
  SELECT path, content, line_no, {trim_sql('line')} AS value FROM file_lines WHERE NOT blank
)"""

FILE_LINE_COUNTS_SQL = f"""WITH {_FILE_LINES_SQL}
SELECT f.path, CAST(count(l.line_no) AS BIGINT) AS lines,
       CAST(count(l.line_no) FILTER (WHERE l.blank) AS BIGINT) AS blank_lines,
       CAST(count(l.line_no) FILTER (WHERE NOT l.blank) AS BIGINT) AS kept_lines
FROM visit_files f LEFT JOIN file_lines l ON l.path = f.path
GROUP BY f.path"""

LOADED_LINES_SQL = f"""WITH {_FILE_LINES_SQL}
SELECT CAST(NULL AS VARCHAR) AS key, value FROM kept"""

MALFORMED_FILE_LINES_SQL = f"""WITH {_FILE_LINES_SQL},
split AS (SELECT path, line_no, {fields_sql('value')} AS f FROM kept)
SELECT path, line_no, CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM split WHERE len(f) < 3 OR NOT {is_valid_time_sql('f[2]')}"""

PARTNER_LINES_LENIENT_SQL = f"""WITH {_FILE_LINES_SQL},
partner_lines AS (SELECT value FROM kept WHERE path LIKE 'landing/partner/%'),
{lenient_sql('partner_lines')}
SELECT location, time, status FROM lenient"""

KIOSK_MESSAGES_SQL = f"""WITH {_FILE_LINES_SQL}, {HOURS_RANGES_SQL},
kiosk AS (
  SELECT value, {fields_sql('value')} AS f FROM kept WHERE path LIKE 'landing/kiosk/%'
),
visits AS (
  SELECT f[1] AS location, f[2] AS time, {time_ns_sql('f[2]')} AS time_ns FROM kiosk
  WHERE CASE WHEN len(f) < 3 OR NOT {is_valid_time_sql('f[2]')} THEN error('malformed line') ELSE true END
),
judged AS (
  SELECT v.*, CASE WHEN {open_sql('v.location', 'v.time_ns')} THEN 'OK' ELSE 'NOK' END AS status FROM visits v
)
SELECT CASE WHEN status = 'OK' THEN 'trip-steps' ELSE 'trip-dlq' END AS topic,
       CAST(NULL AS VARCHAR) AS key, {json_message_sql('location', 'time', 'status')} AS value
FROM judged"""
