"""Benchmark decontamination: find benchmark passages in training documents.

Texts become words of letters and digits, A-Z in lower case. Every window of
``window`` consecutive words of a benchmark item goes into a hash table; an item
with fewer words is one window. Each task scans the word windows of its
documents against that table, compares the words of every hit, and reports the
covered words. Documents are neither exploded nor shuffled.

The table travels to the executors, so it is built from blocks of at most
``block_windows`` windows. A larger benchmark takes one pass per block, each
written out before the next begins.

Defined results for odd input: a null text, or one without words, holds nothing
and hits nothing; repeated rows are judged alike, row by row; an item with a
null id still hits words but is not listed; an output column name that the
documents already have is replaced; an empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.expressions import (
    ASCII_NON_ALPHANUMERIC,
    let,
    lower_ascii,
    split_words,
    window_hashes,
)
from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table

HIT = "struct<first:int,after:int,items:array<string>>"


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window: its ``size`` in words, ``hash``, ``words`` and ``items``."""
    words = split_words(lower_ascii(F.col("text")), ASCII_NON_ALPHANUMERIC)
    split = benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    cut = F.transform(starts, lambda start: F.slice("all", start, window))
    windows = split.where(F.size("all") > 0).select("item", F.explode(cut).alias("list"))
    hashes = F.coalesce(
        *[F.when(F.size("list") == n, F.element_at(window_hashes(F.col("list"), n), 1)) for n in range(1, window + 1)]
    )
    return (
        windows.select(F.size("list").alias("size"), hashes.alias("hash"), F.array_join("list", " ").alias("words"), "item")
        .groupBy("size", "hash", "words")
        .agg(F.collect_set("item").alias("items"))
    )


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    into: str = "contamination",
    block_windows: int = 100_000,
) -> DataFrame:
    """Add a struct column: ``n_words``, ``n_hit`` words and the sorted ``items`` found."""
    windows = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    counts = {row["size"]: row["count"] for row in windows.groupBy("size").count().collect()}
    table = f"{into} hash table"
    blocks = max(1, -(-sum(counts.values()) // block_windows))
    words = split_words(lower_ascii(F.col("text")), ASCII_NON_ALPHANUMERIC)
    found = documents.withColumn(into, F.struct(F.lit(None).cast("int").alias("n_words"), F.array().cast(f"array<{HIT}>").alias("hits")))
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        slots = 1 << (2 * sum(counts.values()) // blocks + 1).bit_length()
        # The scan reads the table once a row, so Spark merges both projections and copies nothing.
        found = found.withColumn(table, _hash_table(own, slots).scalar())
        scanned = let(
            F.struct(words.alias("words"), F.col(table).alias("table")),
            lambda s: F.struct(
                F.size(s["words"]).alias("n_words"),
                F.concat(
                    F.col(into)["hits"],
                    *[_hits(s["words"], s["table"], slots, size) for size in sorted(counts)],
                ).alias("hits"),
            ),
        )
        found = found.withColumn(into, scanned).drop(table)
        if blocks > 1:
            found = materialize(found, "decontamination")
    hits = F.array_sort(F.col(into)["hits"])
    return found.withColumn(
        into,
        F.struct(
            F.col(into)["n_words"].cast("long").alias("n_words"),
            _covered(hits).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda hit: hit["items"])))).alias("items"),
        ),
    )


def _hash_table(windows: DataFrame, slots: int) -> DataFrame:
    """One row with an array of ``slots`` buckets; a window lies in bucket ``hash mod slots``."""
    filled = windows.groupBy(F.pmod("hash", F.lit(slots)).alias("slot")).agg(
        F.collect_list(F.struct("size", "hash", "words", "items")).alias("bucket")
    )
    every = windows.sparkSession.range(slots).withColumnRenamed("id", "slot").join(filled, "slot", "left")
    ordered = F.array_sort(F.collect_list(F.struct("slot", "bucket")))
    return every.agg(F.transform(ordered, lambda entry: entry["bucket"]).alias("table"))


def _hits(words: Column, table: Column, slots: int, size: int) -> Column:
    """The windows of ``size`` words that are in the table, word for word."""

    def bucket(key: Column) -> Column:
        return F.get(table, F.pmod(key, F.lit(slots)).cast("int"))

    def at(key: Column, start: Column) -> Column:
        """Start and hash of a window whose hash is in the table, else null."""
        known = F.exists(bucket(key), lambda entry: entry["hash"] == key)
        return F.when(known, F.struct(start.alias("start"), key.alias("key")))

    def verified(hit: Column) -> Column:
        text = F.array_join(F.slice(words, hit["start"] + 1, size), " ")
        same = F.filter(bucket(hit["key"]), lambda entry: (entry["size"] == size) & (entry["words"] == text))
        return F.struct(
            hit["start"].alias("first"),
            (hit["start"] + size).alias("after"),
            F.element_at(F.transform(same, lambda entry: entry["items"]), 1).alias("items"),
        )

    candidates = F.array_compact(F.transform(window_hashes(words, size), at))
    exact = F.filter(F.transform(candidates, verified), lambda hit: hit["items"].isNotNull())
    return exact.cast(f"array<{HIT}>")


def _covered(hits: Column) -> Column:
    """How many words the hits cover together; they must be in order of their start."""
    start = F.struct(F.lit(0).cast("long").alias("count"), F.lit(0).alias("reach"))

    def add(state: Column, hit: Column) -> Column:
        new = F.greatest(hit["after"] - F.greatest(hit["first"], state["reach"]), F.lit(0))
        return F.struct((state["count"] + new).alias("count"), F.greatest(state["reach"], hit["after"]).alias("reach"))

    return F.aggregate(hits, start, add, lambda state: state["count"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that lie in ten-word passages of ``benchmark``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(documents, read_table(spark, folder, "benchmark"), window=10)
    items = F.col("contamination.items")
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )
