"""JSON message encoding and decoding for the output topics.

A message value is a compact JSON object with the string fields ``location``,
``time`` and ``status``, in that order. Nulls are written as ``null``, and only
the quote, the backslash and control characters are escaped, so non-ASCII text
stays as it is. ``to_json`` gives exactly that once null fields are kept.

Decoding is strict: a value that is not a JSON object, or that carries a field
other than the three, stops the job. ``from_json`` alone would silently ignore
unknown fields, so the keys are checked with ``json_object_keys`` in a filter
condition, ``message_check``, that runs before anything is decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VISIT_FIELDS = ("location", "time", "status")

VISIT_MESSAGE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in VISIT_FIELDS]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_visit(
    location: Column | str = "location",
    time: Column | str = "time",
    status: Column | str = "status",
) -> Column:
    """The JSON message text for one visit."""
    payload = F.struct(
        _col(location).alias("location"),
        _col(time).alias("time"),
        _col(status).alias("status"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def message_check(value: Column | str = "value") -> Column:
    """A filter condition that is true for a decodable message and raises otherwise.

    Null or empty text passes (it decodes to null). Text that is not one JSON
    object and nothing else, or an object with a field other than the three, stops the job.
    """
    text = _col(value)
    keys = F.json_object_keys(text)
    # Keys are read from the first object; as an array element, the text must be one value and no more.
    values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    unknown_keys = F.array_except(keys, F.array(*[F.lit(name) for name in VISIT_FIELDS]))
    return (
        F.when(text.isNull() | (text == ""), F.lit(True))
        .when(keys.isNull() | (F.coalesce(values, F.lit(0)) != 1), F.raise_error(F.concat(F.lit("message is not a JSON object: "), text)))
        .when(
            F.size(unknown_keys) > 0,
            F.raise_error(F.concat(F.lit("message has an unknown field: "), text)),
        )
        .otherwise(F.lit(True))
    )


def decoded_visit(value: Column | str = "value") -> Column:
    """The message as a struct of location, time and status, unescaped.

    Null or empty text gives null, and a missing field is null. Apply
    ``message_check`` first: this expression itself never raises.
    """
    text = _col(value)
    parsed = F.from_json(text, VISIT_MESSAGE_SCHEMA)
    return F.when(text.isNull() | (text == ""), F.lit(None).cast(VISIT_MESSAGE_SCHEMA)).otherwise(parsed)
