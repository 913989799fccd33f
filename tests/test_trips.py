"""Trips, reconciliation and overnight hours on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from turnstile.operators import trips
from turnstile.operators.timetable import written_timetable
from turnstile.sources.topics import RECORD_SCHEMA, read_topic_stream
from turnstile.streaming.last_seen import read_last_seen, start_last_seen_stream

DAY = dt.datetime(2026, 6, 1, 12)
MESSAGES = "key string, value string, timestamp timestamp_ntz"


def message(location: str, time: str) -> str:
    return json.dumps({"location": location, "time": time, "status": "OK"}, separators=(",", ":"))


def test_moves_cross_hours_but_not_days_or_devices(spark):
    rows = [
        ("a", message("Zoo", "09:10"), DAY),
        ("a", message("Museum", "09:50"), DAY),
        ("a", message("Museum", "09:50:00"), DAY),
        ("a", message("Zoo", "14:00"), DAY),
        ("a", message("Pool", "15:00"), DAY + dt.timedelta(days=1)),
        ("b", message("Museum", "08:00"), DAY),
        ("b", message("Zoo", "08:00"), DAY),
        ("b", message("Zoo", "08:30"), DAY),
        (None, message("Pool", "08:00"), DAY),
        ("b", None, DAY),
    ]
    flows = trips.trip_flows(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted(map(tuple, flows)) == [("Museum", "Zoo", 2, 2), ("Zoo", "Museum", 1, 1)]


def test_a_message_without_a_time_stops_the_job(spark):
    rows = [("a", '{"location":"Zoo","status":"OK"}', DAY)]
    with pytest.raises(Exception, match="lacks a field"):
        trips.trip_flows(spark.createDataFrame(rows, MESSAGES)).collect()


@pytest.mark.parametrize("value", ["1", "[]", "true", '{"a":"b"}'])
def test_a_field_that_is_no_text_stops_the_job(spark, value):
    rows = [("a", '{"location":%s,"time":"09:00","status":"OK"}' % value, DAY)]
    with pytest.raises(Exception, match="no text"):
        trips.trip_flows(spark.createDataFrame(rows, MESSAGES)).collect()


def test_only_visits_with_different_counts_are_reported(spark):
    records = [("a", "Zoo,09:00,OK"), ("a", "Zoo,09:00,NOK"), (None, "Zoo,10:00,OK"), ("a", "Zoo,9:00,OK"), ("a", None)]
    messages = [("a", message("Zoo", "09:00")), (None, message("Zoo", "10:00")), (None, message("zoo", "10:00")), ("a", None)]
    found = trips.reconcile_outputs(
        spark.createDataFrame(records, "key string, value string"),
        spark.createDataFrame(messages, "key string, value string"),
    ).collect()
    assert set(map(tuple, found)) == {("a", "Zoo", "09:00", 2, 1), (None, "zoo", "10:00", 0, 1)}


def test_overnight_hours_give_two_ranges(spark):
    hours = [("Bar", "21:00", "02:00"), ("Zoo", "09:00", "17:00"), ("Zoo", "09:00", "17:00")]
    minute = 60 * 10**9
    ranges = written_timetable(spark.createDataFrame(hours, "location string, opens string, closes string")).collect()
    assert sorted(map(tuple, ranges)) == [
        ("Bar", 0, 120 * minute),
        ("Bar", 1260 * minute, 1440 * minute - 1),
        ("Zoo", 540 * minute, 1020 * minute),
    ]


def test_last_seen_table_survives_restarts_and_late_messages(spark, tmp_path):
    topic, table, progress = (str(tmp_path / name) for name in ("topic", "table", "checkpoint"))
    hour = dt.timedelta(hours=1)
    arrivals = [
        [("a", message("Zoo", "09:00"), DAY, 0), ("b", message("Pool", "09:00"), DAY, 1), ("c", None, DAY + hour, 2)],
        [("a", message("Museum", "08:00"), DAY - hour, 3), ("b", None, DAY + hour, 4), ("c", message("Zoo", "07:00"), DAY, 5)],
        [("b", message("Pool", "10:00"), DAY, 6), ("d", message("Bar", "22:00"), DAY, 7), (None, "no message", DAY, 8)],
        [("d", message("Zoo", "12:00"), DAY, 9)],
    ]
    for arrival in arrivals:
        rows = [(key, value, "trip-steps", 0, offset, stamp, 0) for key, value, stamp, offset in arrival]
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(topic)
        start_last_seen_stream(read_topic_stream(spark, topic), table, progress).awaitTermination()
    found = sorted(map(tuple, read_last_seen(spark, table).collect()))
    assert found == [("a", "Zoo", "09:00", DAY), ("d", "Zoo", "12:00", DAY)]
