"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, each set if more than half of the document's word
shingles have it set in their XXH64 hash. Documents link if their fingerprints
differ in at most ``max_distance`` bits, and linked documents form groups.

The bits are cut into a ring of ``max_distance + 1`` segments. If two
fingerprints are close, then from some segment onwards the differences summed
over the next 1, 2, 3... segments stay within their proportional budgets. With
fewer budgeted bits than segments the first segment must be equal and the first
two differ in one bit at most, so fingerprints meet under keys made of those two
segments with one bit of the second left out. Pairs that meet must pass the
budgets of the longer chains before all their bits are compared.

Copies share one fingerprint and are compared once. Fingerprints that meet give
a spanning forest of their links, never all pairs; very large meeting groups are
compared block against block, in separate tasks.

Defined results for odd input: null and empty texts have fingerprint zero, which
links like any other; repeated rows are repeated in the result; documents with a
null id belong to their group without naming it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of a whole text; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:shingles].tolist(), ends[-shingles:].tolist())
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, np.int64)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), ">u8", shingles)
    for block in np.array_split(hashes, shingles // 4096 + 1):
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > shingles).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a long with the 64 bits, for every document."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return documents.select("doc_id", of_texts("text").alias("fingerprint"))


class Ring:
    """Segment masks and difference budgets of the pigeonring filter."""

    def __init__(self, max_distance: int):
        if not 1 <= max_distance < BITS // 2:
            raise ValueError("max_distance must lie between 1 and 31")
        self.max_distance = max_distance
        count = max_distance + 1
        cuts = [BITS * i // count for i in range(count + 1)]
        self.segments = [range(a, b) for a, b in zip(cuts, cuts[1:])]
        # keys[c] = bits two fingerprints must share to meet in chain c; one bit of the second segment is free.
        self.keys, self.first = [], []
        for i, segment in enumerate(self.segments):
            second = self.segments[(i + 1) % count]
            for free in second:
                self.keys.append(sum(1 << b for b in (*segment, *second) if b != free))
                self.first.append(i)
        # chains[n][i] = bits of the n + 1 segments from segment i on.
        self.chains = [
            np.array([sum(1 << b for k in range(n + 1) for b in self.segments[(i + k) % count]) for i in range(count)], np.uint64)
            for n in range(count)
        ]

    def close(self, left: np.ndarray, right: np.ndarray, chain: np.ndarray) -> np.ndarray:
        """Which pairs pass the budget of every chain length, the whole ring last."""
        kept = np.arange(len(left))
        first = np.asarray(self.first)[chain]
        for n, masks in enumerate(self.chains):
            budget = (n + 1) * self.max_distance // len(self.segments)
            differing = np.bitwise_count((left[kept] ^ right[kept]) & masks[first[kept]])
            kept = kept[differing <= budget]
        return kept


def _forest(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that join two trees, when added one after the other."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    joined = []
    for a, b in pairs:
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            joined.append((a, b))
    return joined


def _links_in_runs(ring: Ring, chain: np.ndarray, key: np.ndarray, value: np.ndarray) -> list[tuple[int, int]]:
    """Links between rows with equal chain and key, which lie next to each other."""
    found = []
    left = np.arange(len(key) - 1)
    step = 1
    while len(left):
        left = left[left + step < len(key)]
        left = left[(key[left] == key[left + step]) & (chain[left] == chain[left + step])]
        kept = left[ring.close(value[left], value[left + step], chain[left])]
        found += zip(value[kept].tolist(), value[kept + step].tolist())
        step += 1
    return _forest(found)


def near_links(prints: DataFrame, max_distance: int, block_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct ``fingerprint``. Up to ``block_rows``
    fingerprints with one key are compared at once; larger groups are cut into
    blocks of that size and each pair of blocks is compared on its own.
    """
    ring = Ring(max_distance)
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in ring.keys]
    meeting = F.array(
        *[
            F.struct(F.lit(c).alias("chain"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
            for c, mask in enumerate(signed)
        ]
    )
    keyed = prints.select("fingerprint", F.explode(meeting).alias("at")).select("at.chain", "at.key", "fingerprint")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links inside complete groups; the rows of groups beyond one block are passed on."""
        rest, block = None, 0
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            chain, key = rows["chain"].to_numpy(), rows["key"].to_numpy()
            starts = np.flatnonzero((key[1:] != key[:-1]) | (chain[1:] != chain[:-1])) + 1
            complete, rest = (rows[: starts[-1]], rows[starts[-1] :]) if len(starts) else (rows[:0], rows)
            if block and len(complete):
                yield passed_on(complete[: starts[0]], block)
                complete, block = complete[starts[0] :], 0
            yield from links(complete)
            while len(rest) > block_rows:
                yield passed_on(rest[:block_rows], block)
                rest, block = rest[block_rows:], block + 1
        if block:
            yield passed_on(rest, block)
        elif rest is not None:
            yield from links(rest)

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        found = _links_in_runs(
            ring, rows["chain"].to_numpy(), rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        )
        if found:
            a, b = np.array(found, np.uint64).view(np.int64).T
            yield pd.DataFrame({"a": a, "b": b, "chain": None, "key": None, "block": None})

    def passed_on(rows: pd.DataFrame, block: int) -> pd.DataFrame:
        return pd.DataFrame(
            {"a": rows["fingerprint"], "b": None, "chain": rows["chain"], "key": rows["key"], "block": block}
        )

    compared = materialize(
        keyed.repartition("chain", "key")
        .sortWithinPartitions("chain", "key")
        .mapInPandas(compare, "a long, b long, chain int, key long, block int"),
        "simhash-links",
    )
    large = compared.where("block is not null")
    blocks = large.groupBy("chain", "key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0), "last"))
    facing = large.join(blocks, ["chain", "key"]).select("chain", "key", "a", "block", other.alias("other"))
    facing = facing.select("chain", "key", "a", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        value = rows["a"].to_numpy().view(np.uint64)
        found = _links_in_runs(ring, rows["chain"].to_numpy(), rows["key"].to_numpy(), value)
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    between = facing.groupBy("chain", "key", "low", "high").applyInPandas(compare_blocks, "a long, b long")
    return compared.where("block is null").select("a", "b").union(between).distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, max_distance: int = 3, block_rows: int = 4096
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    ``component_id`` is the smallest id of the documents that are linked with
    this one, directly or through others.
    """
    prints = materialize(fingerprints(documents, shingle_words), "simhash")
    links = near_links(prints.select("fingerprint").distinct(), max_distance, block_rows)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(named, "root").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by four-word SimHash fingerprints at most four bits apart."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
