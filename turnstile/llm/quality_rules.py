"""Quality rules: reject documents by text statistics and a learned decision list.

Statistics come from whole texts. A few fixed limits always hold; beyond them an
ordered list of rules is learned from labelled documents by sequential covering:
each rule is a conjunction of thresholds, grown one condition at a time on two
thirds of the labelled rows, pruned on the rest, and kept only if it is precise
there. The rows it covers are set aside before the next rule is learned. The
list becomes one ordered ``when`` expression, so judging runs inside the JVM.

Defined results for odd input: a null or empty text has no words and fails the
fixed limits; texts of any length are counted whole; repeated rows are judged alike,
row by row; an empty table stays empty; of equally good conditions the first one in the
order of features and thresholds is taken; an output column name
that the documents already have is replaced; without labelled rows the list is
empty and only the fixed limits reject.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.expressions import BLANKS, covered_words, let, split_words, window_hashes
from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEATED_WINDOW = 3

@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def text_statistics(text: Column) -> Column:
    """Counts over the whole text, as one struct of longs.

    ``n_repeat_words`` counts the words inside three-word windows found at
    least twice in the text, the first occurrence included. Window hashes are
    sorted together with their positions, in as few position bits as the text
    needs, so equal windows become neighbours, whose words are then compared.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"[!?;:{}=\[\]()/\\_~^]")).cast("long").alias("n_marks"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[0-9]")).cast("long").alias("n_digits"),
        )

    return let(
        F.struct(split_words(text, BLANKS).alias("words"), lines.alias("lines")),
        lambda parts: counts(parts["words"], parts["lines"]),
    )


def _repeated_words(words: Column) -> Column:
    bits = F.length(F.bin(F.size(words)))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    keyed = let(
        bits,
        lambda b: F.transform(
            window_hashes(words, REPEATED_WINDOW),
            lambda h, i: F.call_function("shiftleft", h, b).bitwiseOR(i.cast("long")),
        ),
    )

    def window(key: Column) -> Column:
        return F.slice(words, key.bitwiseAND(mask).cast("int") + 1, F.lit(REPEATED_WINDOW))

    def same(a: Column, b: Column) -> Column:
        return F.when(F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, window(a) == window(b)).otherwise(F.lit(False))

    def repeated_starts(keys: Column) -> Column:
        # The next but one counts too, should another window with the same short hash lie between equal ones.
        repeated = F.filter(
            keys,
            lambda key, i: same(key, F.get(keys, i - 1))
            | same(key, F.get(keys, i + 1))
            | same(key, F.get(keys, i - 2))
            | same(key, F.get(keys, i + 2)),
        )
        return F.sort_array(F.transform(repeated, lambda key: key.bitwiseAND(mask)))

    starts = let(F.sort_array(keyed), repeated_starts)
    return let(starts, lambda s: covered_words(s, REPEATED_WINDOW))


def features(counts: Column) -> Column:
    """The ratios that rules may test, from a struct of text statistics."""
    words = F.greatest(counts["n_words"], F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    lines = F.greatest(counts["n_lines"], F.lit(1))
    return F.struct(
        (counts["word_chars"] / words).alias("chars_per_word"),
        (counts["n_symbols"] / words).alias("symbols_per_word"),
        (counts["n_marks"] / words).alias("marks_per_word"),
        (counts["n_capitals"] / chars).alias("capitals_per_char"),
        (counts["n_digits"] / chars).alias("digits_per_char"),
        (counts["n_repeat_words"] / words).alias("repeated_words_share"),
        (counts["n_dup_lines"] / lines).alias("repeated_lines_share"),
        counts["n_words"].cast("double").alias("words"),
    )


def fails_limits(counts: Column) -> Column:
    """Whether a text breaks a fixed limit: too short, or mostly repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> list[Rule]:
    """Learn ordered rules that recognise documents labelled ``quality`` 0.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id. Rows with a null label don't count; of several labels of one
    document the best counts. A rule must cover ``min_covered`` poor growing
    rows and reach ``min_precision`` on the growing and the pruning rows. Each
    step is one aggregation by feature and quantile, so only bin counts reach
    Spark's driver.
    """
    labelled = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # Never more than max_labelled ids and labels, so they go to the documents and no text is shuffled.
    # Written out before the limits apply, else Spark would filter every document ahead of the join.
    counted = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(labelled), "doc_id")
        .select("doc_id", "quality", text_statistics(F.col("text")).alias("counts")),
        "quality-rules",
    )
    rows = counted.where(~fails_limits(F.col("counts"))).select(
        (F.col("quality") == 0).alias("poor"),
        (F.pmod(F.xxhash64(F.lit("grow"), "doc_id"), F.lit(3)) > 0).alias("grow"),
        features(F.col("counts")).alias("features"),
    )
    names = rows.schema["features"].dataType.names
    quantiles = rows.agg(
        *[F.percentile_approx(f"features.{n}", [i / 32 for i in range(1, 32)]).alias(n) for n in names]
    ).first()
    if quantiles[names[0]] is None:
        return []
    cuts = {name: sorted(set(quantiles[name])) for name in names}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        growing = rows.where("grow")
        while len(rule) < max_conditions:
            condition = _best_condition(growing, cuts, min_covered)
            if condition is None:
                break
            rule += (condition,)
            growing = growing.where(condition.column(F.col("features")))
        rule = _prune(rows, rule, min_precision, min_covered)
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~_holds(rule, F.col("features")))
    return rules


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], min_covered: int) -> Condition | None:
    """The condition with the largest information gain on poor rows, if any gains.

    Its threshold lies halfway between the two observed values it separates.
    """

    def entry(name: str) -> Column:
        value = F.col(f"features.{name}")
        below = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut < value)
        return F.struct(F.lit(name).alias("feature"), F.size(below).alias("bin"), value.alias("value"))

    counted = (
        rows.select("poor", F.explode(F.array(*[entry(name) for name in cuts])).alias("at"))
        .groupBy("at.feature", "at.bin")
        .agg(
            F.count_if("poor").alias("poor"),
            F.count("*").alias("all"),
            F.min("at.value").alias("low"),
            F.max("at.value").alias("high"),
        )
        .collect()
    )
    best, best_gain = None, 1e-9
    for name in cuts:
        bins = sorted((row for row in counted if row["feature"] == name), key=lambda row: row["bin"])
        poor, total = sum(b["poor"] for b in bins), sum(b["all"] for b in bins)
        if not poor or poor == total:
            continue
        below_poor = below_all = 0
        for here, after in zip(bins, bins[1:]):
            below_poor, below_all = below_poor + here["poor"], below_all + here["all"]
            for above, p, n in (
                (False, below_poor, below_all),
                (True, poor - below_poor, total - below_all),
            ):
                if p >= min_covered:
                    gain = p * (math.log2(p / n) - math.log2(poor / total))
                    if gain > best_gain:
                        best, best_gain = Condition(name, above, (here["high"] + after["low"]) / 2), gain
    return best


def _prune(rows: DataFrame, rule: Rule, min_precision: float, min_covered: int) -> Rule:
    """The beginning of ``rule`` that does best on the pruning rows; empty if none is precise."""
    prefixes = [rule[: i + 1] for i in range(len(rule))]
    if not prefixes:
        return ()
    counts = rows.agg(
        *[
            F.count_if(_holds(prefix, F.col("features")) & F.expr(part) & F.expr(kind)).alias(f"{part}_{kind}_{i}")
            for i, prefix in enumerate(prefixes)
            for part in ("grow", "not grow")
            for kind in ("poor", "not poor")
        ]
    ).first()
    best, best_value = (), 0.0
    for i, prefix in enumerate(prefixes):
        grown, missed = counts[f"grow_poor_{i}"], counts[f"grow_not poor_{i}"]
        hit, wrong = counts[f"not grow_poor_{i}"], counts[f"not grow_not poor_{i}"]
        precise = grown >= min_precision * (grown + missed) and hit >= min_precision * (hit + wrong)
        value = (hit - wrong) / max(hit + wrong, 1) + hit / 1e9
        if grown >= min_covered and hit and precise and value > best_value:
            best, best_value = prefix, value
    return best


def _holds(rule: Rule, ratios: Column) -> Column:
    held = F.lit(True)
    for condition in rule:
        held &= condition.column(ratios)
    return held


def failed_rule(rules: list[Rule], ratios: Column) -> Column:
    """The first rule that holds, as text; null if none does."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(_holds(rule, ratios), F.lit(" and ".join(map(str, rule))))
    return verdict


def judge_quality(documents: DataFrame, rules: list[Rule], into: str = "quality") -> DataFrame:
    """Add a struct column of text statistics, ``base_failed``, ``failed_rule`` and ``kept``."""
    counts = let(
        text_statistics(F.col("text")),
        lambda c: F.struct(
            c.alias("counts"),
            fails_limits(c).alias("base_failed"),
            let(features(c), lambda ratios: failed_rule(rules, ratios)).alias("failed_rule"),
        ),
    )
    judged = let(
        counts,
        lambda j: F.struct(
            j["counts"].alias("counts"),
            j["base_failed"].alias("base_failed"),
            j["failed_rule"].alias("failed_rule"),
            (~j["base_failed"] & j["failed_rule"].isNull()).alias("kept"),
        ),
    )
    return documents.withColumn(into, judged)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the fixed limits and by rules learned from ``labels``."""
    documents = read_table(spark, folder, "documents")
    rules = learn_rules(documents, read_table(spark, folder, "labels"))
    return judge_quality(documents.select("doc_id", "text"), rules).select(
        "doc_id",
        *[f"quality.counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed",
        "quality.kept",
        "quality.failed_rule",
    )
