"""Ranked search: the best documents for each of many queries, found by vector length.

A document is a vector of term impacts, which grow with the occurrences of a term and
shrink with the length of the text; a query is a vector of term weights. The score is
their inner product in whole numbers.

Documents are sorted by the length of their vectors and dealt into buckets. By the
Cauchy-Schwarz inequality no document scores above the product of both lengths, so a
query skips every bucket whose longest vector can't reach its tenth best score so far.
Inside a bucket, the same bound over the query's lighter terms tells which few heavy
terms a good document must share; their postings give the candidates, whose known
products bound the rest once more. What is left is scored exactly in integers. The
longest vectors are searched first, which gives every task a good score to start from.

Defined results for odd input: a null text has no terms and is never found; queries
without terms find nothing; equal scores rank by ascending ``doc_id``, null first;
repeated rows count each on their own, as queries and as documents; texts of any length
are read whole; other columns are ignored; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.byte_words import LETTERS_AND_DIGITS, split_bytes
from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table

# Queries are searched in blocks of about this many bytes of text.
BLOCK_BYTES = 8_000_000
# Documents a task compares with a query at once, as one bucket of similar lengths.
BUCKET_ROWS = 4000
# The share of documents, those with the longest vectors, that is searched first.
HEAD_SHARE = 0.02
# Lengths are compared as floating-point numbers; this is far above their error.
SLACK = 1 + 1e-9


@dataclass
class Query:
    """Term numbers in descending order of weight, and how far the terms behind each place can reach."""

    number: int
    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        squares = self.weights.astype(float) ** 2
        # rest[i] is the length of the query without its first i terms.
        self.rest = np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0.0))


def count_query_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its ``size`` in terms, and number and occurrences of each known term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                sizes, terms, counts = [], [], []
                for text in part.column("text").cast(pa.binary()):
                    words = split_bytes(text.as_py(), LETTERS_AND_DIGITS)
                    known = Counter(map(numbers.get, words))
                    known.pop(None, None)
                    sizes.append(len(words))
                    terms.append(list(known))
                    counts.append(list(known.values()))
                arrays = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], ["doc_id", "size", "terms", "counts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, size long, terms array<int>, counts array<long>"
    )


def impact_vectors(counted: DataFrame, documents: int, words: int) -> DataFrame:
    """The impact of each document's terms, and the ``length`` of that vector."""
    shared = F.expr(f"25 + (75 * size * {documents}L) div {words}L")
    impacts = F.transform("counts", lambda n: F.call_function("div", n * 1_000_000_000, n * 1000 + F.col("slowing") * 8))
    squares = F.aggregate("impacts", F.lit(0.0), lambda total, i: total + i.cast("double") * i)
    vectors = counted.where(F.size("terms") > 0).withColumn("slowing", shared).withColumn("impacts", impacts)
    return vectors.select("doc_id", "terms", "impacts", F.sqrt(squares).alias("length"))


class Bucket:
    """Some documents, by rows and by terms."""

    def __init__(self, rows: pd.DataFrame, vocabulary: int):
        self.length = rows["length"].to_numpy()
        sizes = rows["terms"].map(len).to_numpy()
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.terms = np.concatenate(rows["terms"].to_numpy())
        self.impacts = np.concatenate(rows["impacts"].to_numpy())
        order = np.argsort(self.terms, kind="stable")
        self.posted = np.repeat(np.arange(len(rows)), sizes)[order]
        self.posted_impacts = self.impacts[order]
        self.postings = np.searchsorted(self.terms[order], np.arange(vocabulary + 1))

    def search(self, query: Query, least: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``least``, which is positive, and their scores.

        ``weights`` holds the query's weights by term number.
        """
        longest = self.length.max() * SLACK
        # So many heavy terms: the lighter ones together can't reach the score in any row.
        heavy = int(np.argmax(query.rest * longest < least))
        if not heavy:
            return np.empty(0, int), np.empty(0, int)
        products, squares = np.zeros(len(self.length)), np.zeros(len(self.length))
        for term, weight in zip(query.terms[:heavy], query.weights[:heavy]):
            posted = slice(self.postings[term], self.postings[term + 1])
            impacts = self.posted_impacts[posted].astype(float)
            products[self.posted[posted]] += weight * impacts
            squares[self.posted[posted]] += impacts**2
        left = np.sqrt(np.maximum(self.length**2 * SLACK - squares, 0.0))
        rows = np.flatnonzero((products > 0) & ((products + query.rest[heavy] * left) * SLACK >= least))
        if not len(rows):
            return rows, rows
        sizes = self.ends[rows] - self.starts[rows]
        firsts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - firsts, sizes)
        scores = np.add.reduceat(weights[self.terms[places]] * self.impacts[places], firsts)
        good = scores >= least
        return rows[good], scores[good]


def _search(vectors: DataFrame, queries: list[Query], vocabulary: int, least: dict[int, int], top: int) -> DataFrame:
    """The best documents that each task finds for each query, by its ``number``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {query.number: pd.DataFrame() for query in queries}
        bounds = dict(least)
        weights = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), BUCKET_ROWS):
                rows = batch[begin : begin + BUCKET_ROWS]
                bucket = Bucket(rows, vocabulary)
                for query in queries:
                    weights[query.terms] = query.weights
                    hits, scores = bucket.search(query, bounds.get(query.number, 1), weights)
                    weights[query.terms] = 0
                    if len(hits):
                        new = pd.DataFrame({"number": query.number, "doc_id": rows["doc_id"].to_numpy()[hits], "score": scores})
                        ranked = pd.concat([best[query.number], new]).sort_values(
                            ["score", "doc_id"], ascending=[False, True], na_position="first"
                        )
                        best[query.number] = ranked[:top]
                        if len(ranked) >= top:
                            bounds[query.number] = int(ranked["score"].iloc[top - 1])
        yield from (rows for rows in best.values() if len(rows))

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.mapInPandas(found, f"number long, doc_id {kind}, score long")


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """For each row of ``queries`` (``item_id``, ``text``) its ``top`` documents with a score above 0."""
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    numbered = materialize(queries.select("item_id", "text", F.monotonically_increasing_id().alias("number")), "queries")
    answers = None
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block)
        found = _rank_block(documents, {row["number"]: row["text"] for row in rows.where("text is not null").collect()}, top)
        answers = found if answers is None else answers.union(found)
    if answers is None:
        answers = _best(_search(impact_vectors(count_query_terms(documents.where("false"), {}), 1, 1), [], 0, {}, top), top)
    return numbered.join(answers, "number").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def _rank_block(documents: DataFrame, texts: dict[int, str], top: int) -> DataFrame:
    """Search one block of queries, small enough to send to every task."""
    words = {number: Counter(split_bytes(text.encode(), LETTERS_AND_DIGITS)) for number, text in texts.items()}
    numbers = {term: i for i, term in enumerate(sorted(set().union(*words.values())))}
    counted = materialize(count_query_terms(documents, numbers), "query-terms")
    total = counted.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("words")).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weight = [math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1))) for n in holding.tolist()]
    queries = []
    for number, own in words.items():
        weighed = sorted(((weight[numbers[term]] * n, numbers[term]) for term, n in own.items()), reverse=True)
        weighed = [pair for pair in weighed if pair[0] > 0]
        if weighed:
            weights, terms = zip(*weighed)
            queries.append(Query(number, np.array(terms), np.array(weights, np.int64)))

    vectors = impact_vectors(counted, total["documents"], total["words"] or 1)
    # Sorted by length in every file, so a task meets one narrow bucket after the other.
    longest = [F.desc("length"), F.col("doc_id")]
    vectors = materialize(vectors.repartitionByRange(*longest).sortWithinPartitions(*longest), "impact-vectors")
    cut = vectors.agg(F.percentile_approx("length", 1 - HEAD_SHARE)).first()[0] or 0.0
    head = materialize(_best(_search(vectors.where(F.col("length") >= cut), queries, len(numbers), {}, top), top), "search-head")
    least = {row["number"]: row["score"] for row in head.where(F.col("rank") == top).collect()}
    rest = _search(vectors.where(F.col("length") < cut), queries, len(numbers), least, top)
    return _best(head.drop("rank").union(rest), top)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of ``benchmark``."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
