"""Landing folders of event files, read as lines.

A landing file holds one event line per line. Files are read whole, so each
line keeps its file and 1-based line number, line ends may be LF, CRLF or CR,
and a leading byte-order mark is dropped. A file is one row until its lines are
exploded, which runs in the task that read it: no shuffle is needed.

``read_landing_files`` reads a real folder; any table with ``path`` and
``content`` columns (such as a catalogue of delivered files) works the same.
``read_landing_lines`` reads a folder line by line instead, splitting large
files across tasks; it is the loader's reader when line numbers are not
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.text import is_blank, split_lines, trim_control


def read_landing_files(
    spark: SparkSession, folder: str, files: str | None = None
) -> DataFrame:
    """Every file under a folder as ``path, modified, content`` (UTF-8 text).

    A missing folder is an error. Spark reads no row for a zero-length file;
    such a file has no lines, so only per-file counts can tell it is missing.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if files:
        reader = reader.option("pathGlobFilter", files)
    df = reader.load(folder)
    return df.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.decode("content", "UTF-8").alias("content"),
    )


def read_landing_lines(spark: SparkSession, folder: str, files: str | None = None) -> DataFrame:
    """Every line of every file under a folder as ``path, line``, split across tasks.

    For loading only: large files are split into blocks and read in parallel,
    so one huge file does not land in one task. Lines end at LF, CRLF or CR,
    a final line end starts no extra line and a leading byte-order mark is
    dropped, as with ``file_lines``; line numbers are not kept. A missing
    folder is an error.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if files:
        reader = reader.option("pathGlobFilter", files)
    df = reader.load(folder)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: ``path, line_no, line``, blank lines included."""
    exploded = files.select(
        "path", F.posexplode(split_lines("content")).alias("position", "line")
    )
    return exploded.select(
        "path", (F.col("position") + 1).cast("bigint").alias("line_no"), "line"
    )


def kept_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and trim the rest into ``value``.

    Blank means empty or only whitespace in the Java sense; trimming removes
    U+0000 to U+0020 from both ends. Headers and repeated lines stay.
    """
    return lines.where(~is_blank("line")).withColumn("value", trim_control("line"))


def load_lines(files: DataFrame) -> DataFrame:
    """The event lines a loader publishes: ``key`` (null) and ``value``.

    ``files`` is either whole files (``path, content``) or lines already
    read by ``read_landing_lines`` (``path, line``).
    """
    lines = file_lines(files) if "content" in files.columns else files
    return kept_lines(lines).select(F.lit(None).cast("string").alias("key"), "value")


def read_event_lines(spark: SparkSession, path: str, files: str | None = None) -> DataFrame:
    """Event lines of the text files under ``path``, ready to publish.

    Blank lines are dropped and the rest trimmed of U+0000 to U+0020; headers
    and repeated lines stay. Columns: ``key`` (null) and ``value``. A missing
    path is an error. Large files are read in parallel blocks.
    """
    return load_lines(read_landing_lines(spark, path, files))
