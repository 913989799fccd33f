"""Suffix-array dedup: remove every byte that lies in a long repeated string.

A string of ``LENGTH`` bytes that starts at two places anywhere in the documents
is a repeat, and all its bytes go. To find repeats without one index of
everything, each window of ``LENGTH`` bytes picks an anchor, the ``ANCHOR``-byte
string inside it with the smallest hash. Equal windows pick equal anchors, so
repeats can only lie between places with the same anchor:

1. Every run of windows with one anchor gives a segment, known by the hashes of
   its anchor and of its bytes. Anchors that occur once are done.
2. Segments with equal bytes repeat as a whole.
3. Different segments with one anchor are compared by their bytes: a
   run-compressed Burrows-Wheeler index marks the long matches. An anchor with
   more than ``MAX_INDEXED`` different segments is no task for one index; there,
   hashes of all windows are grouped by Spark instead.

Defined results for odd input: a null text counts as empty; a text shorter than
``LENGTH`` stays whole; repeated rows are copies of each other and lose
everything repeated; ids may be null or repeated; output column names that the
documents already have are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.run_index import RunIndex, join_pieces
from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table

LENGTH = 200
ANCHOR = 48
MAX_INDEXED = 5000
INDEX_BYTES = 2_000_000


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    return mixed ^ (mixed >> np.uint64(32))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash for each string of ``length`` bytes, by doubling the hashed length."""
    power, size, done, covered = _mix(data.astype(np.uint64) + np.uint64(1), np.uint64(7)), 1, None, 0
    while True:
        if length & size:
            done = power if done is None else _mix(done[: len(power) - covered], power[covered:])
            covered += size
        if covered == length:
            return done
        power, size = _mix(power[:-size], power[size:]), 2 * size


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run of windows with one anchor, and the anchor's hash."""
    hashes = string_hashes(np.frombuffer(data, np.uint8), ANCHOR)
    low = np.uint64(0xFFFFFFFF)
    # The position in the lower half lets the leftmost of equal hashes win.
    smallest, size, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * size <= span:
        smallest, size = np.minimum(smallest[:-size], smallest[size:]), 2 * size
    smallest = np.minimum(smallest[: len(smallest) - (span - size)], smallest[span - size :])
    anchors = (smallest & low).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    return first, np.append(first[1:], len(anchors)) - 1, hashes[anchors[first]]


def _keyed(documents: DataFrame) -> DataFrame:
    """Texts as bytes under a key that only equal rows share."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.xxhash64("doc_id", text).alias("row"), text.cast("binary").alias("data"))


def _all_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    digest = xxhash.xxh64_intdigest
    for batch in batches:
        for start in range(0, len(batch), 200):
            parts = []
            for row, data in zip(batch["row"][start : start + 200], batch["data"][start : start + 200]):
                if len(data) >= LENGTH:
                    first, last, anchor = segments(data)
                    spans = zip(first.tolist(), (last + LENGTH).tolist())
                    content = np.fromiter((digest(data[a:b]) for a, b in spans), np.uint64, len(first))
                    parts.append((np.full(len(first), row), first, last, anchor.view(np.int64), content.view(np.int64)))
            if parts:
                columns = map(np.concatenate, zip(*parts))
                yield pd.DataFrame(dict(zip(("row", "first", "last", "anchor", "content"), columns)))


def _cut_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cut = [
            (s["anchor"], s["content"], s["large"], data[s["first"] : s["last"] + LENGTH])
            for data, wanted in zip(batch["data"], batch["wanted"])
            for s in wanted
        ]
        yield pd.DataFrame(cut, columns=["anchor", "content", "large", "data"])


def _marks(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    """Stretches of repeated windows inside the given segments."""
    text, starts = join_pieces([data for _, _, data in rows])
    repeated = np.concatenate([[False], RunIndex(text).repeated(LENGTH), [False]])
    changes = np.flatnonzero(repeated[1:] != repeated[:-1])
    begin, end = changes[::2], changes[1::2]
    piece = np.searchsorted(starts, begin, side="right") - 1
    keys = np.array([row[:2] for row in rows], np.int64).reshape(-1, 2)[piece]
    return pd.DataFrame(
        {"anchor": keys[:, 0], "content": keys[:, 1], "begin": begin - starts[piece], "end": end - 1 - starts[piece]}
    )


def _indexed_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index complete groups of segments, about ``INDEX_BYTES`` at a time."""
    rows: list[tuple[int, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(batch["anchor"], batch["content"], batch["data"]):
            if size >= INDEX_BYTES and row[0] != rows[-1][0]:
                yield _marks(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield _marks(rows)


def _window_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for anchor, content, data in zip(batch["anchor"], batch["content"], batch["data"]):
            hashes = string_hashes(np.frombuffer(data, np.uint8), LENGTH).view(np.int64)
            yield pd.DataFrame({"anchor": anchor, "content": content, "begin": np.arange(len(hashes)), "hash": hashes})


def repeated_spans(documents: DataFrame, max_indexed: int = MAX_INDEXED) -> DataFrame:
    """Per ``row`` key, the ``spans`` of bytes that lie in repeated strings."""
    keyed = _keyed(documents)
    found = keyed.select("row", "data").mapInPandas(
        _all_segments, "row long, first int, last int, anchor long, content long"
    )
    found = materialize(found, "segments")
    again = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    # Written out, so that Spark can split a very common anchor in the join.
    again = materialize(again, "repeated-anchors")
    shared = materialize(found.join(again, "anchor"), "shared-segments")
    distinct = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "last")).alias("example")
    )
    distinct = materialize(distinct, "distinct-segments")
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = (
        distinct.join(variants, "anchor")
        .select(
            "example.row",
            F.struct("anchor", "content", "example.first", "example.last", (F.col("variants") > max_indexed).alias("large")).alias("one"),
        )
        .groupBy("row")
        .agg(F.collect_list("one").alias("wanted"))
    )
    sources = keyed.join(wanted, "row").dropDuplicates(["row"]).select("data", "wanted")
    cut = materialize(
        sources.mapInPandas(_cut_segments, "anchor long, content long, large boolean, data binary"), "compared-segments"
    )
    mark = "anchor long, content long, begin int, end int"
    indexed = cut.where("not large").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_indexed_marks, mark)
    hashed = cut.where("large").mapInPandas(_window_hashes, "anchor long, content long, begin int, hash long")
    twice = hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    windows = hashed.join(twice, "hash").select("anchor", "content", "begin", F.col("begin").alias("end"))
    whole = distinct.where("copies > 1").select("anchor", "content", F.lit(0).alias("begin"), F.lit(None).cast("int").alias("end"))
    marks = indexed.union(windows).union(whole)
    return (
        shared.join(marks, ["anchor", "content"])
        .select(
            "row",
            F.struct(
                (F.col("first") + F.col("begin")).alias("begin"),
                (F.coalesce(F.col("first") + F.col("end"), "last") + LENGTH).alias("end"),
            ).alias("span"),
        )
        .groupBy("row")
        .agg(F.collect_set("span").alias("spans"))
    )


def merge_spans(spans: list | np.ndarray | None) -> list[tuple[int, int]]:
    """Touching and overlapping spans as one."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in (() if spans is None else spans)):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def remove_repeats(documents: DataFrame, max_indexed: int = MAX_INDEXED) -> DataFrame:
    """``doc_id``, the bytes ``kept`` of each text, ``n_bytes``, ``n_removed`` and ``n_spans``.

    What is left may begin or end inside a character, so it stays binary.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, own in zip(texts, spans):
            merged, kept, at = merge_spans(own), [], 0
            for begin, end in merged:
                kept.append(data[at:begin])
                at = end
            left = b"".join([*kept, data[at:]])
            rows.append((left, len(data), len(data) - len(left), len(merged)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = _keyed(documents).join(repeated_spans(documents, max_indexed), "row", "left")
    return joined.select("doc_id", cut("data", "spans").alias("cut")).select("doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
