"""Time-of-day expressions with nanosecond precision.

Times of day are stored as text. A valid time is an ISO local time: two-digit
hour 00-23 and minute, optional seconds, and after the seconds an optional dot
with zero to nine fraction digits. ``9:00``, ``24:00``, padded text and text
with a trailing newline are invalid. A timestamp cast would accept some of
those, so the text is gated by a regular expression and then turned into
nanoseconds since midnight with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day: HH:MM, HH:MM:SS or HH:MM:SS. followed by 0-9 digits.
VALID_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{0,9})?)?\z"

NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_MINUTE = 60 * NANOS_PER_SECOND
NANOS_PER_HOUR = 60 * NANOS_PER_MINUTE

# A closing time written exactly as 00:15 means the last minute of the day.
MIDNIGHT_CLOSE_TEXT = "00:15"
LAST_MINUTE_NS = 23 * NANOS_PER_HOUR + 59 * NANOS_PER_MINUTE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time(c: Column | str) -> Column:
    """True when the text is a valid time of day; false for null text."""
    return F.coalesce(_col(c).rlike(VALID_TIME_PATTERN), F.lit(False))


def time_of_day_ns(c: Column | str, *, validated: bool = False) -> Column:
    """Nanoseconds since midnight for a valid time, else null.

    The fraction is padded on the right to nine digits, so ``12:00:00.5`` is
    half a second after noon. With ``validated=True`` the caller guarantees a
    valid time and the pattern check is skipped.
    """
    text = _col(c)
    # Every cast below sees digits only: seconds are read only when present,
    # and a missing fraction pads to nine zeros. A failing cast is costly.
    hours = F.substring(text, 1, 2).try_cast("bigint")
    minutes = F.substring(text, 4, 2).try_cast("bigint")
    seconds = F.when(F.length(text) >= 8, F.substring(text, 7, 2).try_cast("bigint")).otherwise(F.lit(0))
    fraction = F.rpad(F.substring(text, 10, 9), 9, "0").try_cast("bigint")
    nanos = (
        hours * NANOS_PER_HOUR
        + minutes * NANOS_PER_MINUTE
        + seconds * NANOS_PER_SECOND
        + fraction
    )
    return nanos if validated else F.when(is_valid_time(text), nanos)


def closing_time_ns(c: Column | str) -> Column:
    """Closing bound in nanoseconds, applying the midnight rule.

    A closing text of exactly ``00:15`` becomes 23:59, whatever the opening
    time, so ranges never wrap past midnight.
    """
    text = _col(c)
    return F.when(text == MIDNIGHT_CLOSE_TEXT, F.lit(LAST_MINUTE_NS)).otherwise(
        time_of_day_ns(text)
    )
