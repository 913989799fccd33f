"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPENING_HOURS = "opening_hours"
VISIT_RECORDS = "visit_records"
VISIT_FILES = "visit_files"
ROUTED_MESSAGES = "routed_messages"


def table_path(folder: str, name: str) -> str:
    """The path of a named table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A pattern that makes a stream read a named table, one file or a folder of parts.

    A stream takes a plain path as a folder and would wait for files for ever
    where there is no table, so a missing table is an error here.
    """
    read_table(spark, folder, name)
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; a missing table is an error."""
    return spark.read.parquet(table_path(folder, name))
