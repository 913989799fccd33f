"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnstile.session import new_work_folder


def materialize(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new shared work folder and read them back.

    What follows starts from the written files, so a lost executor costs no more
    than the tasks it was running.
    """
    path = new_work_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
