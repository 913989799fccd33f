"""The two output topics: accepted visits and dead letters.

Routed rows carry ``topic``, ``key`` and ``value``. One writer sends each row
to the output its ``topic`` names. For files, each topic is its own folder
(``topic=trip-steps``, ``topic=trip-dlq``) and the data is gzip-compressed;
for a broker the ``topic`` column picks the topic and gzip is the producer
compression. Writes append and never overwrite.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROUTED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)


def write_routed(
    routed: DataFrame,
    target: str,
    *,
    fmt: str = "parquet",
    compression: str = "gzip",
    options: dict[str, str] | None = None,
) -> None:
    """Append routed rows to the output named by each row's topic."""
    rows = routed.select("topic", "key", "value")
    opts = dict(options or {})
    if fmt == "kafka":
        (
            rows.write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("kafka.compression.type", compression)
            .options(**opts)
            .save()
        )
        return
    (
        rows.write.format(fmt)
        .mode("append")
        .partitionBy("topic")
        .option("compression", compression)
        .options(**opts)
        .save(target)
    )


def read_routed(
    spark: SparkSession, target: str, *, fmt: str = "parquet", missing_ok: bool = False
) -> DataFrame:
    """Read back what the outputs hold, as ``topic, key, value``.

    With ``missing_ok``, outputs that were never written (a stream that has
    seen no record yet) read as empty.
    """
    try:
        df = spark.read.format(fmt).schema(ROUTED_SCHEMA).load(target)
    except AnalysisException as error:
        if not (missing_ok and "PATH_NOT_FOUND" in str(error)):
            raise
        df = spark.createDataFrame([], ROUTED_SCHEMA)
    return df.select("topic", "key", "value")
