"""Source audit, ranked search and source mix against plain Python readings. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from turnstile.llm import ranked_search, source_audit, source_mix

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcéÉ日", k=DRAW.randint(1, 4))) for _ in range(300)]


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(WORDS[int(300 * draw.random() ** 3)].upper() + draw.choice(["", ",", "7", "-"]) for _ in range(words))


ROWS = [(i, prose(i % 37 + 1, i), ("de", "en", None)[i % 3], ("a", "b", "c", None, "")[i % 5], "own") for i in range(300)]
ROWS += [(400, None, "en", "a", None), (401, "", "fr", "a", None), (None, prose(30, 1), "en", "b", None), (402, "1 2 3", "fr", "b", None)]
ROWS += [(403, prose(30_000, 2), "de", "long", None), ROWS[7], ROWS[7]]
SCHEMA = "doc_id long, text string, lang string, source string, term string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(4)


def audit(rows, least: int, top: int) -> list[tuple]:
    """Differences of all pairs of sources, and their outstanding terms, with exact integers."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    result = []
    for lang, held in docs.items():
        kept = [term for term, n in held.items() if n >= least]
        groups = {source: count for (own, source), count in counts.items() if own == lang}

        def billionths(count: Counter) -> list[int]:
            total = sum(count[term] for term in kept)
            return [1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept]

        everywhere = billionths(sum(groups.values(), Counter()))
        p = {source: billionths(count) for source, count in groups.items()}
        for source in groups:
            pairs = [(sum(abs(a - b) for a, b in zip(p[source], p[other])), other) for other in groups if other != source]
            terms = [(a - b, term) for a, b, term in zip(p[source], everywhere, kept) if groups[source][term] and a > b]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:limit]
                result += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)]
    return result


@pytest.mark.parametrize("least", [3, 1000])
def test_sources_differ_as_counted(documents, least):
    found = source_audit.audit_sources(documents, min_documents=least, top_terms=7)
    found = found.select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == sorted(audit(ROWS, least, 7))


def test_more_sources_than_a_band_of_the_matrix(spark):
    rows = [(i, prose(6, i), "en", f"s{i % 300}", None) for i in range(900)]
    found = source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA), min_documents=20, top_terms=3)
    found = found.select("lang", "source", "part", "item", "value", "rank")
    assert set(map(tuple, found.collect())) == set(audit(rows, 20, 3))


def test_quadtree_corrects_the_price_of_empty_squares():
    draw = np.random.default_rng(1)
    values = np.where(draw.random((40, 700)) < 0.01, draw.integers(100, 999, (40, 700)), 0)
    absent = draw.integers(1, 50, 40)
    cells = [(row, -1, absent[row], absent[row]) for row in range(40)]
    cells += [(row, place, values[row, place], absent[row]) for row, place in zip(*np.nonzero(values))]
    tree = source_audit.Quadtree(pd.DataFrame(cells, columns=["row", "place", "p", "absent"]), 0, 700)
    filled = np.where(values > 0, values, absent[:, None])
    for a, b in ((0, 1), (3, 39), (17, 20)):
        expected = np.abs(filled[a] - filled[b]).sum() - 700 * abs(absent[a] - absent[b])
        assert source_audit.pair_corrections(tree, tree)[a, b] == expected


def ranked(rows, queries, top: int) -> list[tuple]:
    """All scores, term by term."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counted = [(row[0], Counter(split(row[1]))) for row in rows if split(row[1])]
    n_docs, n_words = len(counted), sum(sum(count.values()) for _, count in counted)
    holding = Counter(term for _, count in counted for term in count)
    result = []
    for item_id, text in queries:
        scores = []
        for doc_id, count in counted:
            slowing = 25 + 75 * sum(count.values()) * n_docs // n_words
            weight = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 8 * slowing)) for t in split(text) if count[t])
            scores += [(-score, doc_id is not None, doc_id or 0, doc_id)] if score else []
        result += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return result


QUERIES = [(i, prose(i + 1, 50 + i)) for i in range(12)] + [(20, None), (21, ""), (22, "zzz unknown"), (None, WORDS[0] * 1), (3, "7 7")]


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_search_finds_the_best_documents(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    found = ranked_search.rank_documents(documents, queries, top=6).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(ranked(ROWS, QUERIES, 6), key=repr)


def test_short_vectors_and_light_terms_are_left_out_without_loss():
    draw = np.random.default_rng(2)
    vectors = (draw.random((500, 40)) < 0.2) * draw.integers(1, 1000, (500, 40))
    vectors[:, 0] += 1
    rows = pd.DataFrame({"terms": [np.flatnonzero(v) for v in vectors], "impacts": [v[v > 0] for v in vectors]})
    rows["length"] = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    bucket, weights = ranked_search.Bucket(rows, 40), np.zeros(40, np.int64)
    weights[[4, 9, 30]] = [900, 50, 3]
    query = ranked_search.Query(0, np.array([4, 9, 30]), np.array([900, 50, 3]))
    scores = vectors @ weights
    for least in (1, 50_000, 700_000, int(scores.max()), int(scores.max()) + 1, 10**9):
        hits, found = bucket.search(query, least, weights)
        assert hits.tolist() == np.flatnonzero(scores >= least).tolist() and found.tolist() == scores[hits].tolist()


def test_sources_get_their_targets(documents):
    measured = source_mix.measure(documents)
    found = {row["source"]: row for row in source_mix.source_targets(measured).collect()}
    sizes = Counter()
    for _, text, _, source, _ in ROWS:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(filter(lambda name: name is not None, sizes)) + [None]
    weights = dict(zip(names, [3, 1, 2] * 9))
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:
        share = left / sum(weights[name] for name in names)
        full = [name for name in names if share * weights[name] > 2 * sizes[name]]
        if not full:
            break
        targets |= {name: 2.0 * sizes[name] for name in full}
        left -= sum(targets[name] for name in full)
        names = [name for name in names if name not in full]
    targets |= {name: share * weights[name] for name in names}
    assert {name: row["source_size"] for name, row in found.items()} == sizes
    assert {name: row["target"] for name, row in found.items()} == pytest.approx(targets)


def test_the_mix_meets_the_targets_with_whole_documents(spark, documents):
    mixed = source_mix.mix_sources(documents)
    assert mixed.columns == documents.columns
    copies = Counter(map(tuple, mixed.collect()))
    assert copies == Counter(map(tuple, source_mix.mix_sources(documents.repartition(7)).collect()))
    rows = Counter(ROWS)
    assert all(n <= 2 * rows[row] for row, n in copies.items())
    targets = {row["source"]: row["target"] for row in source_mix.source_targets(source_mix.measure(documents)).collect()}
    for source, target in targets.items():
        sizes = {row: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in ROWS if row[3] == source}
        assert abs(sum(copies[row] * size for row, size in sizes.items()) - target) <= max(sizes.values())


def test_empty_tables_give_no_rows(spark, documents):
    empty, queries = documents.where("false"), spark.createDataFrame(QUERIES, "item_id long, text string")
    assert source_audit.audit_sources(empty).count() == 0
    assert source_mix.mix_sources(empty).count() == 0
    assert ranked_search.rank_documents(documents, queries.where("false")).count() == 0
    assert ranked_search.rank_documents(empty, queries).count() == 0
