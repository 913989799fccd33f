"""Generated lines and opening hours against a brute-force reading of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from turnstile.operators import visits as ops
from turnstile.operators.timetable import build_timetable, index_timetable

VALID_TIME = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{0,9})?)?")
PLACES = ["Opera", "Beffroi", "Gare", "Place X"]


def java_split(text: str) -> list[str]:
    parts = text.split(",")
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(text: str) -> str:
    return text.strip("".join(chr(c) for c in range(0x21)))


def nanos(text: str) -> int:
    hh, mm = int(text[0:2]), int(text[3:5])
    ss = int(text[6:8]) if len(text) > 5 else 0
    fraction = (text[9:] + "000000000")[:9] if len(text) > 8 else "000000000"
    return ((hh * 60 + mm) * 60 + ss) * 1_000_000_000 + int(fraction)


def ranges_of(hours):
    table = {}
    for location, opens, closes in hours:
        end = (23 * 60 + 59) * 60 * 1_000_000_000 if closes == "00:15" else nanos(closes)
        table.setdefault(location, []).append((nanos(opens), end))
    return table


def is_open(table, location, time) -> bool:
    t = nanos(time)
    return any(start <= t <= end for start, end in table.get(location, []))


def lenient(table, line):
    if line is None:
        return ("Invalid", "Invalid", "KO")
    fields = java_split(line)
    if len(fields) < 2 or not VALID_TIME.fullmatch(java_trim(fields[1])):
        return ("Invalid", "Invalid", "KO")
    location, time = java_trim(fields[0]), java_trim(fields[1])
    return (location, time, "OK" if is_open(table, location, time) else "KO")


def strict(table, line):
    if line is None:
        return None
    fields = java_split(line)
    if len(fields) < 3 or not VALID_TIME.fullmatch(fields[1]):
        return None
    return "OK" if is_open(table, fields[0], fields[1]) else "NOK"


# Generated lines are made up for the tests; many are malformed on purpose.
two = st.integers(0, 23).map(lambda h: f"{h:02d}")
minute = st.integers(0, 59).map(lambda m: f"{m:02d}")
valid_time = st.one_of(
    st.builds(lambda h, m: f"{h}:{m}", two, minute),
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", two, minute, minute),
    st.builds(lambda h, m, s, f: f"{h}:{m}:{s}.{f}", two, minute, minute, st.text("0123456789", max_size=9)),
)
any_time = st.one_of(valid_time, st.sampled_from(["9:00", "24:00", "25:00", "12h30", " 12:00", "12:00 ", ""]))
place = st.one_of(
    st.sampled_from(PLACES),
    st.sampled_from(PLACES).map(lambda p: f" {p}\t"),
    st.sampled_from(PLACES).map(str.lower),
    st.sampled_from(PLACES).map(lambda p: f'"{p}"'),
    st.just("Nowhere"),
    st.just(""),
)
status = st.sampled_from(["OK", "NOK", "KO", "ok", "", "VALID", "OK "])
line = st.one_of(
    st.builds(lambda p, t, s, tail: f"{p},{t},{s}{tail}", place, any_time, status, st.sampled_from(["", ",", ",,", ",x", ",,x"])),
    st.builds(lambda p, t: f"{p},{t}", place, any_time),
    st.sampled_from([None, "", "  ", ",,,", "location,time,status", "Opera;12:00;OK"]),
)
bound = st.builds(lambda h, m: f"{h}:{m}", two, minute)
hours_rows = st.lists(
    st.tuples(st.sampled_from(PLACES), bound, st.one_of(bound, st.just("00:15"))), min_size=1, max_size=8
)


def results(df, columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy("n").collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(hours=hours_rows, lines=st.lists(line, min_size=1, max_size=120))
def test_validators_match_the_rules(spark, hours, lines):
    table = ranges_of(hours)
    hours_df = spark.createDataFrame(hours, "location string, opens string, closes string")
    index = index_timetable(build_timetable(hours_df))
    raw = spark.createDataFrame([(n, None, v) for n, v in enumerate(lines)], "n long, key string, value string")

    got = results(ops.validate_lines_lenient(raw, index), ["location", "time", "status"])
    assert got == [lenient(table, v) for v in lines]

    expected_strict = [strict(table, v) for v in lines]
    keep = [n for n, verdict in enumerate(expected_strict) if verdict is not None]
    well_formed = raw.where(F.col("n").isin(keep)) if keep else raw.where(F.lit(False))
    routed = ops.strict_visits(well_formed, index)
    got_strict = results(routed, ["status", "topic"])
    assert got_strict == [
        (expected_strict[n], "trip-steps" if expected_strict[n] == "OK" else "trip-dlq") for n in keep
    ]
    index.unpersist()


# Text made up for the tests: any code points but surrogates, nulls included.
message_text = st.one_of(st.none(), st.text(st.characters(exclude_categories=("Cs",)), max_size=30))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(visits=st.lists(st.tuples(message_text, message_text, message_text), min_size=1, max_size=60))
def test_decode_inverts_encode(spark, visits):
    from turnstile.functions.messages import decoded_visit, encode_visit, message_check

    df = spark.createDataFrame(
        [(n, *v) for n, v in enumerate(visits)], "n long, location string, time string, status string"
    )
    messages = df.select("n", encode_visit().alias("value"))
    back = messages.where(message_check("value")).select("n", decoded_visit("value").alias("v"))
    got = [(r["v"]["location"], r["v"]["time"], r["v"]["status"]) for r in back.orderBy("n").collect()]
    assert got == [tuple(v) for v in visits]
    assert all('":' in r["value"] and "\n" not in r["value"] for r in messages.collect())
