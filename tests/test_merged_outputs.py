"""Merging small output files: every message exactly once, whatever happens around it."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from turnstile.sources.merged_outputs import finished_batches, merge_outputs, read_outputs, superseded_batches
from turnstile.sources.outputs import write_routed


def write_batches(spark, target, names) -> list[tuple]:
    """Batches made up for the test, each with one message for both outputs and a repeat."""
    written = []
    for name in names:
        rows = [("trip-steps", name, "a"), ("trip-steps", name, "a"), ("trip-dlq", None, None)]
        frame = spark.createDataFrame(rows, "topic string, key string, value string")
        write_routed(frame, f"{target}/batch={name}")
        written += rows
    return written


def held(messages) -> list[tuple]:
    return sorted(map(tuple, messages.select("topic", "key", "value").collect()), key=str)


def test_readers_find_every_message_once_before_during_and_after(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "outputs")
    written = write_batches(spark, target, ["0", "1", "2", "3", "late-0", "late-1"])
    before = read_outputs(spark, target)
    assert held(before) == sorted(written, key=str)

    # A merge that breaks off after copying, before its batches are named.
    with monkeypatch.context() as patch:
        parquet = DataFrameWriter.parquet

        def broken(self, path, *args, **kwargs):
            if path.endswith("_merges"):
                raise OSError("broken off")
            parquet(self, path, *args, **kwargs)

        patch.setattr(DataFrameWriter, "parquet", broken)
        with pytest.raises(OSError):
            merge_outputs(spark, target)
    assert held(read_outputs(spark, target)) == sorted(written, key=str)

    assert merge_outputs(spark, target) == 4
    assert held(before) == held(read_outputs(spark, target)) == sorted(written, key=str)
    assert superseded_batches(spark, target) == ["batch=0", "batch=1", "batch=2", "batch=late-0"]
    files = [Path(f).name for f in read_outputs(spark, target).inputFiles()]
    assert len(files) < 12 and all(name.endswith(".gz.parquet") for name in files)

    assert merge_outputs(spark, target) == 0
    written += write_batches(spark, target, ["4", "5"])
    assert held(read_outputs(spark, target)) == sorted(written, key=str)
    assert merge_outputs(spark, target) == 2
    assert held(read_outputs(spark, target)) == sorted(written, key=str)


def test_the_newest_batch_of_each_stream_is_left_out():
    names = {"batch=9", "batch=10", "batch=a-7-0", "batch=a-7-1", "batch=b-3"}
    assert finished_batches(names) == {"batch=9", "batch=a-7-0"}


def test_a_merge_holds_no_rows_in_memory(spark, tmp_path):
    """Merged files may be far larger than a task's memory, so their rows must only pass through."""
    target, logs, conf = tmp_path / "outputs", tmp_path / "logs", tmp_path / "conf"
    written = write_batches(spark, str(target), ["0", "1", "2"])
    logs.mkdir()
    conf.mkdir()
    settings = {"enabled": "true", "dir": logs.as_uri(), "compress": "false", "rolling.enabled": "false"}
    (conf / "spark-defaults.conf").write_text("".join(f"spark.eventLog.{name} {value}\n" for name, value in settings.items()))
    root = str(Path(__file__).parent.parent)
    env = dict(os.environ, SPARK_CONF_DIR=str(conf), PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    command = [sys.executable, "-m", "turnstile", "merge", "--target", str(target), "--master", "local[2]"]
    done = subprocess.run(command, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and "2 batches merged" in done.stdout, done.stderr[-2000:]
    assert held(read_outputs(spark, str(target))) == sorted(written, key=str)

    events = [json.loads(line) for log in logs.iterdir() if not log.name.endswith(".crc") for line in log.open()]
    tasks = [event["Task Metrics"] for event in events if event["Event"] == "SparkListenerTaskEnd"]
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) >= 6
    assert max(task["Peak Execution Memory"] for task in tasks) == 0


def test_batches_without_messages_are_merged_too(spark, tmp_path):
    target = str(tmp_path / "outputs")
    for name in range(3):
        write_routed(spark.createDataFrame([], "topic string, key string, value string"), f"{target}/batch={name}")
    assert merge_outputs(spark, target) == 2
    assert held(read_outputs(spark, target)) == []
    written = write_batches(spark, target, ["3", "4", "5"])
    assert merge_outputs(spark, target) == 3
    assert held(read_outputs(spark, target)) == sorted(written, key=str)
