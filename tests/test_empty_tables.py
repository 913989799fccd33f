"""Every job on a folder of empty tables returns an empty result."""

from __future__ import annotations

import pytest

from turnstile.__main__ import JOBS
from turnstile.sources.topics import RECORD_SCHEMA


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty") / "tables"
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(str(folder / "visit_records.parquet"))
    spark.createDataFrame([], RECORD_SCHEMA).drop("timestamp_type").write.parquet(str(folder / "routed_messages.parquet"))
    spark.createDataFrame([], "location string, opens string, closes string").write.parquet(
        str(folder / "opening_hours.parquet")
    )
    spark.createDataFrame([], "path string, modified timestamp_ntz, content string").write.parquet(
        str(folder / "visit_files.parquet")
    )
    return str(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_folder, name):
    assert JOBS[name](spark, empty_folder).count() == 0
