"""Topic logs: the input and output topics of the visit validator.

A topic log holds broker records with the columns of ``RECORD_SCHEMA``: text
key and value, topic, partition, offset and broker timestamp. Two storage
forms are supported with the same columns:

* ``fmt="kafka"``: a live broker; ``location`` is the bootstrap server list.
  Key and value bytes are read as UTF-8 text. This form needs the Spark Kafka
  connector on the cluster.
* any file format (Parquet by default): ``location`` is a folder of record
  files, those in folders below it included, optionally narrowed by a file-name glob. Topic and partition filters
  are pushed down to the scan.

Reading a log as a stream uses a fixed schema, so nothing is inferred from the
data, and each micro-batch reads only files it has not read before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED_TOPIC = "trip-steps"
DEAD_LETTER_TOPIC = "trip-dlq"
INPUT_TOPIC = "visit-events"
IMPORT_TOPIC = "visit-imports"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


# A backlog is worked off in micro-batches of about this many bytes of files.
DEFAULT_BATCH_BYTES = str(16 * 1024**3)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("timestampType").alias("timestamp_type"),
    )


def _topic_filter(topic: str | list[str] | None) -> Column | None:
    if topic is None:
        return None
    topics = [topic] if isinstance(topic, str) else list(topic)
    return F.col("topic").isin(*topics)


def _subscription(topic: str | list[str] | None) -> tuple[str, str]:
    """The broker option that names the topics; without any, all are read."""
    if topic is None:
        return "subscribePattern", ".*"
    return "subscribe", topic if isinstance(topic, str) else ",".join(topic)


# How many times its own partition count an input may be spread over.
MAX_SPREAD_FACTOR = 8


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input read from few splits over more tasks.

    An input read from few splits (a small topic, a file with few row groups,
    a micro-batch of few broker partitions) would keep most cores idle. It is
    spread round-robin over ``min_partitions`` tasks (by default the
    session's default parallelism), but at most ``MAX_SPREAD_FACTOR`` times
    its own partition count, so a tiny micro-batch on a large cluster does
    not become thousands of tiny tasks. A large input already has many
    splits and is returned as it is, so no shuffle is added where the data is
    big. For a broker source, the reader's ``minPartitions`` option splits
    busy partitions without any shuffle and is the better tool.
    """
    try:
        wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the input as it is.
        return df
    target = min(wanted, max(current, 1) * MAX_SPREAD_FACTOR)
    return df.repartition(target) if current < target else df


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str | list[str] | None = None,
    *,
    fmt: str = "parquet",
    files: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the records of one or more topics as a batch table."""
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", location)
        reader = reader.option(*_subscription(topic))
        return _from_kafka(reader.options(**opts).load())
    opts.setdefault("recursiveFileLookup", "true")
    reader = spark.read.format(fmt).schema(RECORD_SCHEMA).options(**opts)
    if files:
        reader = reader.option("pathGlobFilter", files)
    df = reader.load(location)
    condition = _topic_filter(topic)
    return df if condition is None else df.where(condition)


def read_topic_stream(
    spark: SparkSession,
    location: str,
    topic: str | list[str] | None = None,
    *,
    fmt: str = "parquet",
    files: str | None = None,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one or more topics as an unbounded stream of records."""
    opts = dict(options or {})
    if fmt == "kafka":
        # A first start reads what the topic retains; later starts go on from the checkpoint.
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
        reader = reader.option(*_subscription(topic))
        return _from_kafka(reader.options(**opts).load())
    opts.setdefault("recursiveFileLookup", "true")
    reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA).options(**opts)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif "maxBytesPerTrigger" not in opts:
        reader = reader.option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
    df = reader.load(location)
    condition = _topic_filter(topic)
    return df if condition is None else df.where(condition)


def read_event_stream(
    spark: SparkSession,
    location: str,
    *,
    fmt: str = "parquet",
    files: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the input topic ``visit-events``: key and value as text."""
    return read_topic_stream(spark, location, INPUT_TOPIC, fmt=fmt, files=files, options=options)


def _next_offsets(spark: SparkSession, location: str, topic: str, fmt: str) -> list[tuple[int, int]]:
    """Every partition of a topic folder with one more than its largest offset; partition 0 for a new one."""
    try:
        last = read_topic(spark, location, topic, fmt=fmt).groupBy("partition").agg(F.max("offset").alias("last")).collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        last = []
    return sorted((row["partition"], row["last"] + 1) for row in last) or [(0, 0)]


def publish_events(
    lines: DataFrame,
    location: str,
    topic: str = INPUT_TOPIC,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    load: str | None = None,
) -> None:
    """Append event lines to a topic with null keys; returns once written.

    ``lines`` needs a ``value`` column. Lines are appended unchanged and in no
    particular order. In a topic folder they are dealt over the partitions that the
    topic has, with offsets behind all earlier ones of their partition, unique but
    with gaps; one writer at a time may append. A failed write fails the job rather
    than skipping lines. A ``load`` with a name of its own can be repeated after a
    failure: it replaces what its earlier attempt left in the topic folder.
    """
    records = lines.select(
        F.lit(None).cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.lit(topic).alias("topic"),
    )
    opts = dict(options or {})
    if fmt == "kafka":
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", location)
            .option("topic", topic)
            .options(**opts)
            .save()
        )
        return
    partitions = _next_offsets(lines.sparkSession, location, topic, fmt)
    place = F.array(*[F.struct(F.lit(p).alias("partition"), F.lit(o).cast("long").alias("next")) for p, o in partitions])
    # Each task deals its lines in turn and starts at another partition.
    turn = F.pmod(F.col("_number") + F.spark_partition_id(), F.lit(len(partitions))).cast("int")
    stamped = (
        records.withColumn("_number", F.monotonically_increasing_id())
        .withColumn("_place", F.get(place, turn))
        .select(
            "key",
            "value",
            "topic",
            F.col("_place.partition").alias("partition"),
            (F.col("_place.next") + F.col("_number")).alias("offset"),
            F.localtimestamp().alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
        )
    )
    writer = stamped.write.format(fmt).options(**opts)
    if load:
        writer.mode("overwrite").save(f"{location}/load={load}")
    else:
        writer.mode("append").save(location)
