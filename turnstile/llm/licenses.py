"""License scans: find license notices in documents by their rarest words.

Every notice is indexed by its highest-IDF words with their positions, by how
many of the scanned documents hold each word. The scan looks a document's words up
in this index and intersects the postings by relative position: words that agree on
where a notice would start add up their weight. A notice counts if enough of
its weight agrees and its key phrases stand in the document word for word.
A few fixed phrases always count.

Defined results for odd input: a null or empty text has no words and no license;
a text of any length is scanned whole; repeated rows are scanned alike; an empty
table gives an empty one; of words that are equally rare, those that come first in a
notice are indexed; an output column name that the documents already have is replaced.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.expressions import ASCII_NON_ALPHANUMERIC, let, lower_ascii, split_words
from turnstile.sources.tables import read_table

# Phrases that always name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual notices, in lower case without punctuation, with the phrases each must hold.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        ["permission is hereby granted free of charge"],
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        ["this permission notice shall be included in all copies"],
    ),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license", "version 2"]),
    (
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0",
        ["except in compliance with the license", "apache org licenses license 2 0"],
    ),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    (
        "gpl",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        ["gnu general public license"],
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ["redistribution and use in source and binary forms"],
    ),
    (
        "bsd",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    ),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ["distribute this software for any purpose with or without fee is hereby granted"],
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ["free and unencumbered software released into the public domain"],
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software",
        ["in no event will the authors be held liable for any damages arising from the use of this software"],
    ),
]

# One-line notices word the sentence around the license's name freely. What they share
# is the name, which is both the notice to index and its key phrase.
ONE_LINE_NOTICES = {
    "gpl": ["gnu general public license", "gnu gpl", "under the gpl", "gplv2", "gplv3", "license identifier gpl"],
    "lgpl": [
        "gnu lesser general public license",
        "gnu library general public license",
        "gnu lgpl",
        "under the lgpl",
        "lgplv2",
        "lgplv3",
        "license identifier lgpl",
    ],
    "agpl": ["gnu affero general public license", "gnu agpl", "under the agpl", "agplv3", "license identifier agpl"],
    "mit": ["license identifier mit"],
    "apache-2": ["apache license 2 0", "apache 2 0 license", "license identifier apache 2 0"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd", "bsd style license"],
    "isc": ["isc license", "license identifier isc"],
    "mpl-2": ["mozilla public license 2 0", "mozilla public license version 2 0", "license identifier mpl 2 0"],
    "epl": ["eclipse public license", "license identifier epl"],
    "eupl": ["european union public licence", "license identifier eupl"],
    "bsl-1": ["boost software license", "license identifier bsl 1 0"],
    "zlib": ["zlib license", "license identifier zlib"],
    "artistic": ["artistic license", "license identifier artistic"],
    "unlicense": ["under the unlicense", "license identifier unlicense"],
    "cc0": ["cc0", "creative commons zero"],
    "cc-by": ["cc by 3 0", "cc by 2 0", "creative commons attribution 4 0", "creative commons attribution 3 0"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"],
    "cc-by-nc": ["creative commons attribution noncommercial", "creative commons attribution non commercial"],
}
NOTICES += [(label, name, [name]) for label, names in ONE_LINE_NOTICES.items() for name in names]

RARE_WORDS = 5
MIN_SCORE = 0.6


@dataclass(frozen=True)
class Notice:
    """A notice's rarest words: position and share of the weight by word."""

    label: str
    words: dict[str, tuple[int, float]]
    phrases: list[list[str]]


def _words(documents: DataFrame) -> Column:
    return split_words(lower_ascii(documents["text"]), ASCII_NON_ALPHANUMERIC)


def document_frequencies(documents: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """In how many documents each of ``words`` occurs; words in none are left out."""
    wanted = F.split(F.lit(" ".join(sorted(set(words)))), " ")
    held = documents.select(F.explode(F.array_intersect(_words(documents), wanted)).alias("word"))
    return {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}


def index_notices(documents: DataFrame, notices: list[tuple[str, str, list[str]]] = NOTICES) -> list[Notice]:
    """Keep the words of each notice that occur in the fewest documents.

    A notice is left out if its key phrases have a word that no document holds.
    """
    split = [(label, text.split(), [p.split() for p in phrases]) for label, text, phrases in notices]
    spread = document_frequencies(documents, (word for _, words, _ in split for word in words))
    most = max(spread.values(), default=0)
    index = []
    for label, words, phrases in split:
        if not all(word in spread for phrase in phrases for word in phrase):
            continue
        weight = {word: math.log(1 + most / spread[word]) for word in words if word in spread}
        rarest = sorted(weight, key=lambda word: (-weight[word], words.index(word)))[:RARE_WORDS]
        total = sum(weight[word] for word in rarest)
        index.append(Notice(label, {word: (words.index(word), weight[word] / total) for word in rarest}, phrases))
    return index


def find_licenses(documents: DataFrame, notices: list[Notice] | None = None, into: str = "licenses") -> DataFrame:
    """Add a struct column: ``n_words``, phrase ``places``, and labels with their score.

    ``places`` has start and label of every fixed phrase in order; ``noticed``
    has label and score, up to 1, of every license that a notice in the index gives.
    """
    notices = index_notices(documents) if notices is None else notices
    fixed = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    wanted = {word for notice in notices for word in notice.words}
    anchors = {tuple(p): _anchor(p, wanted) for p in [p for p, _ in fixed] + [p for n in notices for p in n.phrases]}
    wanted |= {phrase[at] for phrase, at in anchors.items()}
    needed = {word for notice in notices for word in _needed(notice)}
    needed |= {phrase[anchors[tuple(phrase)]] for phrase, _ in fixed}

    def scan(words: Column) -> Column:
        at = F.transform(words, lambda word, i: F.when(word.isin(sorted(wanted)), F.struct(word.alias("word"), i.alias("at"))))
        none = F.array().cast("array<struct<word:string,at:int>>")
        hits = F.when(F.exists(words, lambda word: word.isin(sorted(needed))), F.array_compact(at)).otherwise(none)
        return let(hits, lambda found: judge(words, found))

    def judge(words: Column, hits: Column) -> Column:
        places = F.concat(
            *[
                F.transform(
                    _places(words, hits, phrase, anchors[tuple(phrase)]),
                    lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
                )
                for phrase, label in fixed
            ]
        )
        none = F.array().cast("array<struct<label:string,score:double>>")
        noticed = F.when(F.size(hits) > 0, _noticed(words, hits, notices, anchors)).otherwise(none) if notices else none
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array_sort(places).alias("places"),
            noticed.alias("noticed"),
        )

    return documents.withColumn(into, let(_words(documents), scan))


def _needed(notice: Notice) -> list[str]:
    """Rarest words of which a document must hold one, as the others weigh too little."""
    needed, left = [], 1.0
    for word, (_, weight) in notice.words.items():
        if left < MIN_SCORE:
            break
        needed.append(word)
        left -= weight
    return needed


def _anchor(phrase: list[str], wanted: set[str]) -> int:
    """The position of a word to look a phrase up by: an indexed one, else the longest."""
    return max(range(len(phrase)), key=lambda i: (phrase[i] in wanted, len(phrase[i]), -i))


def _stands(words: Column, hit: Column, phrase: Column, anchor: Column) -> Column:
    """Whether ``phrase`` stands in ``words`` with its word number ``anchor`` at ``hit``."""
    start = F.greatest(hit["at"] - anchor, F.lit(0))
    return (hit["word"] == F.get(phrase, anchor)) & (F.slice(words, start + 1, F.size(phrase)) == phrase)


def _places(words: Column, hits: Column, phrase: list[str], anchor: int) -> Column:
    """Where the words of ``phrase`` stand one after the other."""
    expected = F.array(*map(F.lit, phrase))
    found = F.filter(hits, lambda hit: _stands(words, hit, expected, F.lit(anchor)))
    return F.transform(found, lambda hit: hit["at"] - anchor)


def _noticed(words: Column, hits: Column, notices: list[Notice], anchors: dict[tuple[str, ...], int]) -> Column:
    """Label and best score of every license with a notice that is there."""
    postings: dict[str, list[dict]] = {}
    for number, notice in enumerate(notices):
        for word, (position, weight) in notice.words.items():
            postings.setdefault(word, []).append({"notice": number, "position": position, "weight": weight})
    index = _constant(postings, "map<string,array<struct<notice:int,position:int,weight:double>>>")
    checks = _constant(
        [
            {"label": n.label, "phrases": [{"words": p, "anchor": anchors[tuple(p)]} for p in n.phrases]}
            for n in notices
        ],
        "array<struct<label:string,phrases:array<struct<words:array<string>,anchor:int>>>>",
    )

    def starts(hit: Column) -> Column:
        """Where each notice with this word would start, and the word's weight in it."""
        return F.transform(
            F.coalesce(index[hit["word"]], F.array()),
            lambda p: F.struct(p["notice"].alias("notice"), (hit["at"] - p["position"]).alias("start"), p["weight"].alias("weight")),
        )

    def add(state: Column, entry: Column) -> Column:
        same = (state["notice"] == entry["notice"]) & (state["start"] == entry["start"])
        agreed = entry["weight"] + F.when(same, state["sum"]).otherwise(0.0)
        return let(agreed, lambda total: F.struct(
            entry["notice"].alias("notice"),
            entry["start"].alias("start"),
            total.alias("sum"),
            F.when(total < MIN_SCORE, state["found"])
            .when(F.exists(state["found"], lambda f: (f["notice"] == entry["notice"]) & (f["score"] >= total)), state["found"])
            .otherwise(F.concat(state["found"], F.array(F.struct(entry["notice"].alias("notice"), total.alias("score")))))
            .alias("found"),
        ))

    def complete(found: Column) -> Column:
        """Whether every key phrase of the notice is there."""
        return F.forall(
            F.get(checks, found["notice"])["phrases"],
            lambda phrase: F.exists(hits, lambda hit: _stands(words, hit, phrase["words"], phrase["anchor"])),
        )

    state = F.expr("named_struct('notice', -1, 'start', 0, 'sum', 0D, 'found', cast(array() as array<struct<notice:int,score:double>>))")
    agreeing = F.aggregate(F.array_sort(F.flatten(F.transform(hits, starts))), state, add, lambda end: end["found"])
    labelled = F.transform(
        F.filter(agreeing, complete),
        lambda f: F.struct(F.get(checks, f["notice"])["label"].alias("label"), F.round(f["score"], 9).alias("score")),
    )
    return let(labelled, lambda all_found: F.filter(
        F.array_distinct(all_found),
        lambda one: ~F.exists(all_found, lambda other: (other["label"] == one["label"]) & (other["score"] > one["score"])),
    ))


def _constant(value: object, schema: str) -> Column:
    """A nested value as a column that is the same in every row."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, and where."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    places, noticed = F.col("licenses.places"), F.col("licenses.noticed")
    named = F.transform(places, lambda place: place["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "licenses.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.get(places, F.lit(0))["start"].cast("long").alias("first_word"),
        F.element_at(F.when(F.size(places) > 0, places), -1)["start"].cast("long").alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, F.transform(noticed, lambda notice: notice["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform(noticed, lambda n: n["score"])), F.when(F.size(places) > 0, 1.0), F.lit(0.0)).alias("score"),
    )
