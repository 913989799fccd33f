"""SentencePiece encoding and decoding by unigram scores.

A text becomes the sequence of vocabulary pieces with the highest sum of log
scores, found by the Viterbi algorithm over a double-array trie of the pieces.
Characters that no piece covers become one byte piece for each UTF-8 byte.
A blank is written as the whitespace marker, and one is put in front of the text,
so that its first word is encoded like any other. Decoding undoes all of it and
gives back the exact text, markers that were part of the text included.

Defined results for odd input: a null text stays null, as ids and as text; an
empty text has the id of the leading marker alone; texts of any length are encoded
whole, word by word; of equally good piece sequences the one whose last differing
piece starts first is taken; repeated rows are encoded alike; an empty table
stays empty; output column names that the documents already have are replaced.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# A piece never goes on behind the end of a word or over a line feed.
WORD = re.compile(r"\x20*[^\x20\n]+|\n|\x20+")
# Memory for encoded words in each Python worker, and what one costs besides its text and ids.
CACHE_BYTES = 100_000_000
WORD_OVERHEAD = 190
# Rows that are encoded or decoded at once.
SLICE_ROWS = 250
# The model a Python worker used last. Workers outlive tasks, so it is read once, not for every task.
_LOADED: dict[str, PieceModel] = {}


@dataclass
class DoubleArray:
    """A trie of byte strings in two arrays.

    The child of node ``n`` for byte ``b`` is ``base[n] + b`` if ``check`` of
    that place is ``n``. ``value`` holds the number of the key that ends at a
    node, or -1.
    """

    base: list[int] = field(default_factory=lambda: [1])
    check: list[int] = field(default_factory=lambda: [-1])
    value: list[int] = field(default_factory=lambda: [-1])

    @classmethod
    def of(cls, keys: dict[bytes, int]) -> DoubleArray:
        """The trie of all ``keys`` with their numbers."""
        trie, ordered = cls(), sorted(keys)
        waiting, free, wide = [(0, 0, 0, len(ordered))], 257, 1
        while waiting:
            node, depth, first, last = waiting.pop()
            if first < last and len(ordered[first]) == depth:
                trie.value[node] = keys[ordered[first]]
                first += 1
            children: dict[int, list[int]] = {}
            for i in range(first, last):
                children.setdefault(ordered[i][depth], [i, i])[1] = i + 1
            if not children:
                continue
            while free < len(trie.check) and trie.check[free] >= 0:
                free += 1
            labels = list(children)
            # A single child fills the first gap; several look only behind the last such place.
            base = free - labels[0] if len(labels) == 1 else wide
            while any(base + b < len(trie.check) and trie.check[base + b] >= 0 for b in labels):
                base += 1
            wide = base if len(labels) > 1 else wide
            missing = base + 256 - len(trie.check)
            if missing > 0:
                trie.base += [0] * missing
                trie.check += [-1] * missing
                trie.value += [-1] * missing
            trie.base[node] = base
            for b, (i, j) in children.items():
                trie.check[base + b] = node
                waiting.append((base + b, depth + 1, i, j))
        # Room for one more byte behind every node, so a lookup never leaves the arrays.
        trie.check += [-1] * 256
        return trie


class PieceModel:
    """Pieces with log scores, able to encode and decode texts."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: list[int]):
        """``pieces`` maps the text of a piece, blanks for markers, to its id and score."""
        if any(b" " in p.lstrip(b" ") or b"\n" in p for p in pieces):
            raise ValueError("a piece may hold blanks only at its beginning, and no line feed")
        self.trie = DoubleArray.of({piece: i for piece, (i, _) in pieces.items()})
        self.scores = {i: score for i, score in pieces.values()}
        self.byte_ids = byte_ids
        self.byte_score = min(self.scores.values(), default=0.0) - 10.0
        self.texts = {i: piece for piece, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.key = xxhash.xxh3_128_hexdigest(repr((sorted(pieces.items()), byte_ids)))
        self.words: dict[str, bytes] = {}
        self.room = CACHE_BYTES

    def __reduce__(self):
        """Send the model without its cached words; a worker that has it already keeps its own."""
        arrays = [array("i", numbers).tobytes() for numbers in (self.trie.base, self.trie.check, self.trie.value)]
        return _loaded, (self.key, arrays, self.scores, self.byte_ids, self.byte_score, self.texts)

    def encode_word(self, word: str) -> list[int]:
        """The best pieces of one word, by the Viterbi algorithm."""
        text = word.encode("utf-8", "surrogatepass")
        size, base, check, value = len(text), self.trie.base, self.trie.check, self.trie.value
        scores, byte_score = self.scores, self.byte_score
        best = [-math.inf] * (size + 1)
        best[0] = 0.0
        last: list[tuple[int, int]] = [(0, 0)] * (size + 1)
        for start in range(size):
            here = best[start]
            # One byte piece for a byte that no piece covers.
            if here + byte_score > best[start + 1]:
                best[start + 1] = here + byte_score
                last[start + 1] = (start, self.byte_ids[text[start]])
            node = 0
            for end in range(start, size):
                child = base[node] + text[end]
                if check[child] != node:
                    break
                node = child
                piece = value[node]
                if piece >= 0 and here + scores[piece] > best[end + 1]:
                    best[end + 1] = here + scores[piece]
                    last[end + 1] = (start, piece)
        ids, at = [], size
        while at:
            at, piece = last[at]
            ids.append(piece)
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text. Common words come from a bounded cache."""
        parts, cache = [], self.words
        for word in WORD.findall(" " + text):
            ids = cache.get(word)
            if ids is None:
                ids = array("i", self.encode_word(word)).tobytes()
                if self.room > 0 and len(word) <= 64:
                    cache[word] = ids
                    self.room -= len(word) + len(ids) + WORD_OVERHEAD
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def _loaded(key: str, arrays: list[bytes], *rest) -> PieceModel:
    """The worker's own copy of a model; another one used before makes room for it."""
    if key not in _LOADED:
        _LOADED.clear()
        model = PieceModel.__new__(PieceModel)
        model.key, model.trie = key, DoubleArray(*[array("i", numbers).tolist() for numbers in arrays])
        model.scores, model.byte_ids, model.byte_score, model.texts = rest
        model.words, model.room = {}, CACHE_BYTES
        _LOADED[key] = model
    return _LOADED[key]


def load_pieces(model_file: str | None = None) -> PieceModel:
    """Read the pieces of a SentencePiece model file.

    The file defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names. Files of merged pairs hold
    ranks where unigram files hold log scores; ranks are turned into log scores
    by Zipf's law.
    """
    import sentencepiece

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    if all(score <= 0 and score == int(score) for score in scores.values()):
        total = sum(1 / (1.0 - score) for score in scores.values())
        scores = {i: -math.log((1.0 - score) * total) for i, score in scores.items()}
    pieces = {model.id_to_piece(i).replace(MARKER, " ").encode(): (i, score) for i, score in scores.items()}
    return PieceModel(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def _add_columns(rows: DataFrame, fields: list[T.StructField], source: str, compute: Callable) -> DataFrame:
    """Add columns that ``compute`` derives from the column ``source``, a few hundred rows at a time.

    Memory is thus bounded by a slice of rows, not by a whole Arrow batch with all its results.
    """
    names = [field.name for field in fields]
    packed = rows.select(F.struct(*[c for c in rows.columns if c not in names or c == source]).alias("row"))
    schema = T.StructType([packed.schema["row"], *fields])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                row = batch.column("row").slice(begin, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([row, *compute(pc.struct_field(row, source))], ["row", *names])

    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in names]
    return packed.mapInArrow(added, schema).select(*kept, *names)


def encode_texts(documents: DataFrame, model: PieceModel, ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add an array column with the piece ids of every text.

    With ``decoded``, a column of that name gets the text that the ids give
    back, which shows in one pass whether the encoding lost anything.
    """
    fields = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        fields.append(T.StructField(decoded, T.StringType()))

    def encoded(texts: pa.Array) -> list[pa.Array]:
        found = [None if text is None else model.encode(text) for text in texts.to_pylist()]
        columns = [pa.array(found, pa.list_(pa.int32()))]
        if decoded:
            columns.append(pa.array([None if own is None else model.decode(own) for own in found], pa.string()))
        return columns

    return _add_columns(documents, fields, "text", encoded)


def decode_texts(encoded: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that the piece ids stand for."""

    def texts(rows: pa.Array) -> list[pa.Array]:
        return [pa.array([None if row is None else model.decode(np.array(row, np.int32)) for row in rows.to_pylist()], pa.string())]

    return _add_columns(encoded, [T.StructField(text, T.StringType())], ids, texts)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and tell whether the text came back."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(documents, load_pieces(), decoded="decoded").select(
        "doc_id",
        "ids",
        F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"),
    )
