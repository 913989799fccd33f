"""Misspelt places against a plain reading of edit distance, on names made up for the tests."""

from __future__ import annotations

import random

from duckdb_check import data_folder
from turnstile.operators.repair import closest_names
from turnstile.plans.trips import repair_misspelt_visits
from turnstile.plans.visits import validate_visits


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def expected(texts, names) -> dict[str, str]:
    found = {}
    for text in set(texts) - set(names) - {None}:
        near = sorted((edits(text, name), name) for name in set(names) if abs(len(text) - len(name)) <= 2)
        if near and near[0][0] <= 2 and (len(near) == 1 or near[1][0] > near[0][0]):
            found[text] = near[0][1]
    return found


def test_closest_names_equal_all_distances(spark):
    draw = random.Random(4)
    word = lambda least, most: "".join(draw.choices("abé ’日", k=draw.randint(least, most)))
    names = [word(0, 9) for _ in range(60)] + [word(10, 20) for _ in range(60)] + ["", "a"]
    texts = [word(0, 9) for _ in range(200)] + ["x" * 4000, None, "", names[0]]
    for name in names * 4:
        text = list(name)
        for _ in range(draw.randint(1, 3)):
            at = draw.randint(0, len(text))
            text[at : at + draw.randint(0, 1)] = draw.choice(["", "z", "é"])
        texts.append("".join(text))
    found = closest_names(
        spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in names], "name string")
    ).collect()
    assert len(found) == len({row["text"] for row in found})
    assert {row["text"]: row["corrected"] for row in found} == expected(texts, names)


def test_repaired_visits_of_the_tables(spark):
    folder = data_folder("sf0.001")
    names = [row["location"] for row in spark.read.parquet(f"{folder}/opening_hours.parquet").collect()]
    visits = validate_visits(spark, folder).collect()
    corrected = expected({row["location"] for row in visits}, names)
    repaired = repair_misspelt_visits(spark, folder).collect()
    assert {(r["partition"], r["offset"], r["corrected"]) for r in repaired} == {
        (v["partition"], v["offset"], corrected[v["location"]]) for v in visits if v["location"] in corrected
    }
    judged = {(v["location"], v["time"]): v["status"] for v in visits}
    pairs = [(judged[r["corrected"], r["time"]], r["status"]) for r in repaired if (r["corrected"], r["time"]) in judged]
    assert pairs and all(one == other for one, other in pairs)
