"""Secret scans: credentials in documents, by fixed patterns and a trained tagger.

Three patterns always hold: values assigned to names like ``password`` or
``token``, access key ids, and long hexadecimal strings. A conditional random
field, trained on lines where the patterns matched, adds secrets of other forms.
All positions count code points, the end exclusive.

Defined results for odd input: a null or empty text has no secrets; repeated rows
are scanned alike; an output column name that the documents already have is
replaced; without any pattern match to learn from, only the patterns count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import secret_tagger
from turnstile.llm.secret_tagger import BEGIN, INSIDE, MIN_LENGTH, OUTSIDE, Example, SecretTagger
from turnstile.sources.tables import read_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]+")
NAMES = (b"passw", b"secret", b"token", b"key")
KINDS = ("assign", "access", "hex", "model")
SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


def _table(classes: dict[str, str]) -> bytes:
    """A byte translation to class letters; all other bytes become blanks."""
    table = bytearray(b" " * 256)
    for letter, members in classes.items():
        for byte in members.encode():
            table[byte] = ord(letter)
    return bytes(table)


LETTERS = "abcdefghijklmnopqrstuvwxyz"
HEX_CLASS = _table({"h": "0123456789abcdef"})
TOKEN_CLASS = _table({"a": LETTERS + LETTERS.upper() + "0123456789+/_-"})


def pattern_spans(text: str, flat: bytes) -> list[Span]:
    """Matches of the fixed patterns; ``flat`` has one byte for each character of ``text``."""
    found = []
    lower = flat.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m.group(2)) >= 6]
    if b"AKIA" in flat:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m.group()) >= 20]
    if b"h" * 24 in flat.translate(HEX_CLASS):
        found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text) if len(m.group()) >= 24]
    return found


def _candidates(text: str, flat: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of the tokens with which a secret may begin."""
    classes = flat.translate(TOKEN_CLASS)
    start = classes.find(b"a" * MIN_LENGTH)
    while start >= 0:
        end = classes.find(b" ", start)
        end = len(classes) if end < 0 else end
        if secret_tagger.is_candidate(text[start:end]):
            yield start, end
        start = classes.find(b"a" * MIN_LENGTH, end)


def _candidate_lines(text: str, flat: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of the lines that hold a candidate of the tagger."""
    line_end = -1
    for start, end in _candidates(text, flat):
        if start > line_end:
            line_end = text.find("\n", end)
            line_end = len(text) if line_end < 0 else line_end
            yield text.rfind("\n", 0, start) + 1, line_end


def secret_spans(text: str | None, tagger: SecretTagger | None) -> list[Span]:
    """All secrets of a text by start and kind; tagged ones only where no pattern matched."""
    text = text or ""
    flat = text.encode("latin-1", "replace")
    found = pattern_spans(text, flat)
    if tagger:
        known = sorted(span[1:] for span in found)
        traits = None
        for start, end in _candidate_lines(text, flat):
            traits = traits or secret_tagger.file_traits(text)
            for a, b in tagger.spans(text[start:end], traits):
                if not any(a + start < y and x < b + start for x, y in known):
                    found.append(("model", a + start, b + start))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _values(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Start and end of the secret values in pattern matches, without the names they are assigned to."""
    return [ASSIGNMENT.match(text, a, b).span(2) if kind == "assign" else (a, b) for kind, a, b in found]


def _examples(text: str, context: int = 20) -> Iterator[Example]:
    """Tagged tokens around each secret value, or around each other candidate of a text without one."""
    flat = text.encode("latin-1", "replace")
    known = sorted(set(_values(text, pattern_spans(text, flat))))
    traits = secret_tagger.file_traits(text)
    for start, end in known or _candidates(text, flat):
        # Some hundred characters on each side hold the tokens that count.
        before = max(0, start - 10 * context)
        tokens = secret_tagger.tokens_of(text[before : end + 10 * context])
        texts, tags = secret_tagger.spaced(tokens), []
        # One value of each kind may reach in from before.
        near = known[max(0, bisect_left(known, (before, 0)) - 3) : bisect_left(known, (end + 10 * context, 0))]
        for token, (_, a, b) in zip(texts, tokens):
            value = next((v for v in near if v[0] <= a + before and b + before <= v[1]), None)
            goes_on = value and tags and tags[-1] != OUTSIDE and token[0] != " "
            tags.append(INSIDE if goes_on else BEGIN if value and secret_tagger.is_candidate(token) else OUTSIDE)
        at = next((i for i, (_, a, _) in enumerate(tokens) if a + before >= start), 0)
        part = slice(max(0, at - context), at + context)
        if BEGIN in tags[part] or not known:
            yield texts[part], tags[part], traits


def train_tagger(documents: DataFrame, sample_documents: int = 4000, max_examples: int = 600) -> SecretTagger | None:
    """Train on pattern matches from all documents and on a sample of the others.

    Up to half of the ``max_examples`` examples hold secrets, drawn from every
    document with a match, so that rare secrets are learned too. The rest comes
    from the ``sample_documents`` documents with the smallest hash of their id.
    Null without a secret in any document.
    """

    def examples(drawn: DataFrame, secret: bool, most: int) -> list[Row]:
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = [t for t in batch["text"] if t and bool(pattern_spans(t, t.encode("latin-1", "replace"))) >= secret]
                found = [example for text in texts for example in _examples(text) if (BEGIN in example[1]) == secret]
                yield pd.DataFrame(found, columns=["tokens", "tags", "traits"])

        found = drawn.select("text").mapInPandas(rows, "tokens array<string>, tags array<int>, traits string").distinct()
        return found.orderBy(F.xxhash64("tokens"), "tokens", "traits").limit(most).collect()

    rows = examples(documents, True, max_examples // 2)
    if not rows:
        return None
    ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    others = documents.select("doc_id", "text").join(ids.distinct(), "doc_id")
    rows += examples(others, False, max_examples - len(rows))
    found = [(list(row["tokens"]), list(row["tags"]), row["traits"]) for row in rows]
    secrets = sum(BEGIN in tags for _, tags, _ in found)
    return secret_tagger.train(secret_tagger.vary(found, copies=max(1, max_examples // (2 * secrets))))


def find_secrets(documents: DataFrame, tagger: SecretTagger | None, into: str = "secrets") -> DataFrame:
    """Add an array column with kind, start and end of every secret, in order."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, tagger)] for t in texts])

    return documents.withColumn(into, spans("text"))


def redact_secrets(documents: DataFrame, tagger: SecretTagger | None, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in their texts replaced by ``mark``."""

    def redact(text: str | None) -> str | None:
        kept, at = [], 0
        for _, start, end in secret_spans(text, tagger):
            if end > at:
                # Overlapping secrets share one mark.
                kept += [text[at:start], mark] if start >= at else []
                at = end
        return "".join([*kept, text[at:]]) if kept else text

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(text) for text in texts], dtype=object)

    return documents.withColumn("text", redacted("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, train_tagger(documents))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
