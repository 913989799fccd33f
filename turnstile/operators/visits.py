"""The visit validator: parse, validate, route, audit and encode.

Each operator maps a DataFrame to a DataFrame with built-in expressions only,
so the same code runs on a table and on a stream, passes extra columns (key,
partition, offset, ...) through untouched, and never moves a visit through
Python. Together they form one narrow stage per input split; the only data
that moves is the small opening-hours index, which is broadcast.

The strict path stops the job on a malformed record: a null value, fewer than
three fields, or a time that is not a valid time of day (also at unknown
locations). Each check is a filter condition that is true or raises, placed
right after the rows are scoped: filters are never pruned, and since no
projection raises, the optimizer cannot move a raising expression ahead of
the filters that scope the rows.

The lenient path never fails: it trims the fields, labels rejects ``KO`` and
turns malformed lines into the ``Invalid, Invalid, KO`` sentinel row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.messages import encode_visit
from turnstile.functions.text import field, split_fields, trim_control
from turnstile.functions.times import is_valid_time, time_of_day_ns
from turnstile.operators.timetable import mark_open
from turnstile.sources.topics import ACCEPTED_TOPIC, DEAD_LETTER_TOPIC

ACCEPTED = "OK"
REJECTED = "NOK"
LENIENT_REJECTED = "KO"
INVALID = "Invalid"

# Prefixes of audit lines, by output topic.
ACCEPTED_AUDIT_PREFIX = "OK >> "
REJECTED_AUDIT_PREFIX = "NOK >> "


def _fail(message: str, text: Column | None = None) -> Column:
    if text is None:
        return F.raise_error(F.lit(message))
    return F.raise_error(F.concat(F.lit(message), F.coalesce(text, F.lit("null"))))


def strict_record_check(value: Column | str = "value", *, check_time: bool = False) -> Column:
    """A filter condition that is true for a line the strict path accepts.

    For a null value, fewer than three fields or, with ``check_time``, a
    second field that is not a valid time, evaluating it raises an error that
    stops the job. Used as a filter right after the rows are scoped, it is
    never pruned (not even by ``count()``), and no projection has to raise.
    """
    text = F.col(value) if isinstance(value, str) else value
    fields = split_fields(text)
    check = F.when(text.isNull(), _fail("visit record has a null value")).when(
        F.size(fields) < 3, _fail("visit record has fewer than three fields: ", text)
    )
    if check_time:
        check = check.when(
            ~is_valid_time(field(fields, 2)), _fail("visit record has an invalid time: ", text)
        )
    return check.otherwise(F.lit(True))


def valid_time_check(time: Column | str = "time") -> Column:
    """A filter condition that is true for a valid time and raises otherwise."""
    t = F.col(time) if isinstance(time, str) else time
    return F.when(is_valid_time(t), F.lit(True)).otherwise(_fail("visit has an invalid time: ", t))


def parse_visits(raw: DataFrame, value: str = "value") -> DataFrame:
    """Add ``location``, ``time`` and claimed ``status``: fields 1 to 3 as written.

    Further fields are ignored and nothing is trimmed. A null value or fewer
    than three fields stops the job. The time is not checked here.
    """
    fields = split_fields(value)
    return raw.where(strict_record_check(value)).select(
        *[c for c in raw.columns if c not in ("location", "time", "status")],
        field(fields, 1).alias("location"),
        field(fields, 2).alias("time"),
        field(fields, 3).alias("status"),
    )


def require_valid_time(visits: DataFrame) -> DataFrame:
    """Stop the job at a visit whose time is not a valid time of day."""
    return visits.where(valid_time_check("time"))


def validate_visits(
    visits: DataFrame, index: DataFrame, place: Column | str = "location", **join_options
) -> DataFrame:
    """Overwrite ``status`` with ``OK`` when the location is open at the time.

    ``index`` is the result of ``index_timetable``. Open means some range of
    exactly this location contains the time, bounds included, to the
    nanosecond; anything else, unknown locations included, is ``NOK``. The
    claimed status has no effect. A time that is not a valid time stops the
    job. Overlapping or repeated ranges add no rows. ``place`` is what the index
    is searched for, if it holds more than plain locations.
    """
    checked = require_valid_time(visits).withColumn("_time_ns", time_of_day_ns("time", validated=True))
    looked_up = mark_open(checked, index, place, "_time_ns", **join_options)
    status = F.when(F.col("_open"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    columns = [c for c in visits.columns if c != "status"]
    return looked_up.select(*columns, status.alias("status"))


def output_topic(status: Column | str = "status") -> Column:
    """``trip-steps`` for a status of exactly ``OK``, else ``trip-dlq``.

    A null or any other status is a dead letter, so routing is total.
    """
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == ACCEPTED, F.lit(ACCEPTED_TOPIC)).otherwise(F.lit(DEAD_LETTER_TOPIC))


def route_visits(validated: DataFrame) -> DataFrame:
    """Add ``topic``: every visit lands in exactly one output."""
    return validated.withColumn("topic", output_topic("status"))


def audit_line(
    topic: Column | str = "topic",
    location: Column | str = "location",
    time: Column | str = "time",
    status: Column | str = "status",
) -> Column:
    """``OK >> `` or ``NOK >> `` by output, then the visit as ``location,time,status``.

    A null field prints as ``null``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (topic, location, time, status)]
    prefix = F.when(cols[0] == ACCEPTED_TOPIC, F.lit(ACCEPTED_AUDIT_PREFIX)).otherwise(
        F.lit(REJECTED_AUDIT_PREFIX)
    )
    return F.concat(prefix, F.format_string("%s,%s,%s", cols[1], cols[2], cols[3]))


def audit_visits(routed: DataFrame) -> DataFrame:
    """Add the audit ``line`` of each routed visit; the data is unchanged."""
    return routed.withColumn("line", audit_line())


def encode_visits(routed: DataFrame) -> DataFrame:
    """Replace the visit columns with its JSON message ``value``."""
    keep = [c for c in routed.columns if c not in ("location", "time", "status", "value")]
    return routed.select(*keep, encode_visit().alias("value"))


def strict_visits(raw: DataFrame, index: DataFrame, **join_options) -> DataFrame:
    """Parse, validate and route raw records: the strict validator end to end."""
    return route_visits(validate_visits(parse_visits(raw), index, **join_options))


def lenient_fields(value: Column | str = "value") -> tuple[Column, Column, Column]:
    """Trimmed location and time of a line, and whether it is well formed.

    Well formed means a non-null value with at least two fields whose trimmed
    time is a valid time.
    """
    text = F.col(value) if isinstance(value, str) else value
    fields = split_fields(text)
    location = trim_control(field(fields, 1))
    time = trim_control(field(fields, 2))
    well_formed = text.isNotNull() & (F.size(fields) >= 2) & is_valid_time(time)
    return location, time, F.coalesce(well_formed, F.lit(False))


def validate_lines_lenient(raw: DataFrame, index: DataFrame, value: str = "value", **join_options) -> DataFrame:
    """Validate dirty lines without ever failing.

    Adds ``location``, ``time`` and ``status``. Well-formed lines keep their
    trimmed location and time and get ``OK`` when open, else ``KO`` (unknown
    locations keep their text). Malformed lines become ``Invalid, Invalid, KO``.
    """
    location, time, well_formed = lenient_fields(value)
    staged = raw.select(
        "*",
        F.when(well_formed, location).alias("_location"),
        F.when(well_formed, time).alias("_time"),
        F.when(well_formed, time_of_day_ns(time, validated=True)).alias("_time_ns"),
    )
    looked_up = mark_open(staged, index, "_location", "_time_ns", **join_options)
    status = F.when(F.col("_open"), F.lit(ACCEPTED)).otherwise(F.lit(LENIENT_REJECTED))
    columns = [c for c in raw.columns if c not in ("location", "time", "status")]
    return looked_up.select(
        *columns,
        F.coalesce(F.col("_location"), F.lit(INVALID)).alias("location"),
        F.coalesce(F.col("_time"), F.lit(INVALID)).alias("time"),
        status.alias("status"),
    )
