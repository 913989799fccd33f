"""Diagnostics against brute-force versions on inputs built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from turnstile.operators import diagnostics
from turnstile.sources.topics import RECORD_SCHEMA

BASE = dt.datetime(2026, 6, 1)


def brute_force_late(rows):
    late = []
    for topic, partition, offset, stamp in rows:
        earlier = [s for t, p, o, s in rows if t == topic and p == partition and o < offset]
        if earlier and max(earlier) > stamp:
            late.append((topic, partition, offset, max(earlier)))
    return sorted(late)


# Records below are made up for the tests.
@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_late_records_match_brute_force(spark, block_size):
    rng = random.Random(block_size)
    rows = []
    for topic in ("visit-events", "visit-imports"):
        for partition in range(3):
            for offset in range(40):
                minutes = offset * 10 + (-rng.randint(0, 200) if rng.random() < 0.2 else 0)
                rows.append((topic, partition, offset, BASE + dt.timedelta(minutes=minutes)))
    df = spark.createDataFrame(
        [(None, "x", t, p, o, s, 0) for t, p, o, s in rows], RECORD_SCHEMA
    )
    got = diagnostics.late_records(df, block_size=block_size).collect()
    assert sorted((r["topic"], r["partition"], r["offset"], r["latest_before"]) for r in got) == brute_force_late(rows)
    for r in got:
        assert r["late_by_us"] == (r["latest_before"] - r["timestamp"]) // dt.timedelta(microseconds=1)


def test_duplicates_treat_nulls_as_equal(spark):
    rows = [
        (None, None, "visit-imports", 0, 1, BASE, 0),
        (None, None, "visit-imports", 1, 2, BASE + dt.timedelta(hours=1), 0),
        ("k", "a", "visit-events", 0, 3, BASE, 0),
        ("k", "A", "visit-events", 0, 4, BASE, 0),
    ]
    got = diagnostics.duplicate_records(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    assert [(r["topic"], r["key"], r["value"], r["copies"], r["first_timestamp"], r["last_timestamp"]) for r in got] == [
        ("visit-imports", None, None, 2, BASE, BASE + dt.timedelta(hours=1))
    ]


@pytest.mark.parametrize(
    "value, reason",
    [(None, "null_value"), ("", "too_few_fields"), ("  ", "too_few_fields"), ("a,12:00,", "too_few_fields"),
     ("a,9:00,x", "bad_time"), ("a, 12:00,x", "bad_time"), ("location,time,status", "bad_time"), ("a,12:00,x", None)],
)
def test_malformed_reasons(spark, value, reason):
    df = spark.createDataFrame([(value,)], "value string").select(diagnostics.malformed_reason("value").alias("r"))
    assert df.first()["r"] == reason
