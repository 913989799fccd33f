"""Spark session set-up and shared work folders.

Jobs that write intermediate tables, stream checkpoints or outputs put them in
a fresh folder under the cluster's shared checkpoint folder, the
``spark.checkpoint.dir`` setting. On a cluster that setting must name shared
storage; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "turnstile",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    try:
        spark.sparkContext.setLogLevel("ERROR")
    except Exception:
        # A Spark Connect session has no SparkContext; its server sets logging.
        pass
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    That is the ``spark.checkpoint.dir`` setting, or else a folder already
    given to ``SparkContext.setCheckpointDir``. A local session with neither
    gets a new temporary folder as its checkpoint folder. Any other session
    must name one, since executors on other machines cannot see a local
    folder.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if base:
        return base.rstrip("/")
    context = spark.sparkContext
    base = context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/turnstile/{job}-{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder or file at ``path``, on any file system that Spark can reach."""
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context.hadoopConfiguration()).exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in a folder, on any file system that Spark can reach."""
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc
    place = jvm.org.apache.hadoop.fs.Path(path)
    return [found.getPath().getName() for found in place.getFileSystem(context.hadoopConfiguration()).listStatus(place)]


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """The size of all files in the given folders and those below them."""
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc
    places = [jvm.org.apache.hadoop.fs.Path(path) for path in paths]
    return sum(place.getFileSystem(context.hadoopConfiguration()).getContentSummary(place).getLength() for place in places)
