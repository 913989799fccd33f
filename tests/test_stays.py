"""Stays of devices, whatever the order and the batches in which their messages arrive."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

from turnstile.sources.topics import RECORD_SCHEMA, read_topic_stream
from turnstile.streaming.stays import read_stays, start_stays_stream

START = dt.datetime(2026, 6, 1, 22)
GAP = dt.timedelta(hours=4)


def steps(seed: int, number: int) -> list[tuple]:
    """Messages made up for the test: a few places, equal times, pauses around four hours."""
    draw, rows, at = random.Random(seed), [], START
    pauses = [dt.timedelta(0), dt.timedelta(seconds=20), dt.timedelta(minutes=50), GAP, GAP - dt.timedelta(microseconds=1)]
    for offset in range(number):
        at += draw.choice(pauses)
        value = json.dumps({"location": draw.choice("ÄÄÄb"), "time": "09:00", "status": "OK"})
        rows.append((draw.choice("kkl"), value, "trip-steps", draw.randrange(3), offset, at, 0))
    return rows + rows[:3]


def stays(rows: list[tuple]) -> list[tuple]:
    """A plain reading of what a stay is."""
    found = []
    for key, own in groupby(sorted(rows, key=lambda r: (r[0], r[5], r[3], r[4])), key=lambda r: r[0]):
        last = None
        for row in own:
            place = json.loads(row[1])["location"]
            if last and last[1] == place and row[5] - last[3] < GAP:
                last[3:] = row[5], last[4] + 1
            else:
                last = [key, place, row[5], row[5], 1]
                found.append(last)
    return sorted(map(tuple, found))


def test_late_messages_correct_earlier_stays(spark, tmp_path):
    topic, table, checkpoint = (str(tmp_path / name) for name in ("topic", "table", "checkpoint"))
    rows = steps(3, 150)
    odd = [(None, rows[0][1]), ("k", None), ("k", "")]
    random.Random(5).shuffle(rows)
    arrived = []
    for part in (rows[:70], rows[70:75], rows[75:]):
        extra = [(key, value, "trip-steps", 0, 1000, START, 0) for key, value in odd]
        spark.createDataFrame(part + extra, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        # Each start is a restart on the same checkpoint.
        start_stays_stream(read_topic_stream(spark, topic, "trip-steps"), table, checkpoint).awaitTermination()
        arrived += part
        assert sorted(map(tuple, read_stays(spark, table).collect())) == stays(arrived)
