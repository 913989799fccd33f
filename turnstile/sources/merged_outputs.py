"""Few large files in place of the many small ones that a stream leaves in its outputs.

A stream writes every micro-batch to a folder ``batch=<name>`` of its outputs. A merge
copies finished batches into a few gzip files under ``_merged`` and then names these
batches in a one-file table under ``_merges``. That file appears as a whole, and
``read_outputs`` reads a batch from the merged files once it is named there and from
its own folder before. So readers find every message exactly once at any moment, and a
merge broken off earlier leaves nothing that a reader sees.

Merged batches keep their folders, since earlier readers may still use them.
``superseded_batches`` names them for a clean-up when no such reader is left.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile.session import folder_names, stored_bytes
from turnstile.sources.outputs import ROUTED_SCHEMA

FILE_BYTES = 512 * 1024**2
MERGES = "run string, batch string"


def _merges(spark: SparkSession, target: str) -> dict[str, str]:
    """The merge that holds each merged batch."""
    try:
        return dict(map(tuple, spark.read.schema(MERGES).parquet(f"{target}/_merges").select("batch", "run").collect()))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return {}


def _batches(spark: SparkSession, target: str) -> set[str]:
    return {name for name in folder_names(spark, target) if name.startswith("batch=")}


def _output_folders(spark: SparkSession, target: str, batches: set[str]) -> dict[str, list[str]]:
    """The folders that these batches wrote for each output, by their common name ``topic=<t>``."""
    outputs = defaultdict(list)
    for batch in sorted(batches):
        for name in folder_names(spark, f"{target}/{batch}"):
            if name.startswith("topic="):
                outputs[name].append(f"{target}/{batch}/{name}")
    return outputs


def _read(spark: SparkSession, base: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{base}/{name}" for name in sorted(folders)]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)


def finished_batches(names: set[str]) -> set[str]:
    """All batches but the newest of each stream, which the stream may still be writing or redo."""
    numbered = {name: re.fullmatch(r"(.*?)(\d+)", name).groups() for name in names}
    newest: dict[str, int] = {}
    for stream, number in numbered.values():
        newest[stream] = max(newest.get(stream, 0), int(number))
    return {name for name, (stream, number) in numbered.items() if int(number) < newest[stream]}


def merge_outputs(spark: SparkSession, target: str, schema: T.StructType = ROUTED_SCHEMA, file_bytes: int = FILE_BYTES) -> int:
    """Merge the finished batches under ``target`` that no merge holds yet; returns their number.

    ``schema`` has the columns of the messages, ``topic`` among them. Files get about
    ``file_bytes`` each. Streams may go on writing, but only one merge may run at a time.

    Each output is copied by itself. One write for all would sort the rows of every file
    by topic first, and so hold them in memory.
    """
    new = finished_batches(_batches(spark, target)) - set(_merges(spark, target))
    if len(new) < 2:
        return 0
    run = f"run={uuid.uuid4().hex}"
    merged = f"{target}/_merged/{run}"
    outputs = _output_folders(spark, target, new)
    stored = T.StructType([field for field in schema if field.name != "topic"])
    for name, folders in outputs.items():
        files = math.ceil(stored_bytes(spark, folders) / file_bytes)
        messages = spark.read.schema(stored).parquet(*folders).coalesce(max(files, 1))
        messages.write.option("compression", "gzip").parquet(f"{merged}/{name}")
    if not outputs:
        # Batches without messages: readers still look for the folder.
        spark.createDataFrame([], schema).write.partitionBy("topic").parquet(merged)
    named = spark.createDataFrame([(run, name) for name in sorted(new)], MERGES)
    named.coalesce(1).write.mode("append").parquet(f"{target}/_merges")
    return len(new)


def read_outputs(spark: SparkSession, target: str, schema: T.StructType = ROUTED_SCHEMA) -> DataFrame:
    """Every message in the outputs under ``target`` once, merged or not."""
    batches, merges = _batches(spark, target), _merges(spark, target)
    single = _read(spark, target, list(batches - set(merges)), schema)
    return single.union(_read(spark, f"{target}/_merged", list(set(merges.values())), schema))


def superseded_batches(spark: SparkSession, target: str) -> list[str]:
    """Batch folders that new readers no longer use."""
    return sorted(_batches(spark, target) & set(_merges(spark, target)))
