"""Token ids as length-delimited binary records, with an offset index.

Documents are sorted by id and cut into ranges; each range becomes one file of
records, one per document. A record is

    length of the ids in bytes    8 bytes
    masked checksum of the length 4 bytes
    the ids                       2 or 4 bytes each
    masked checksum of the ids    4 bytes

with all numbers little-endian. A masked checksum is a CRC-32, rotated and
shifted by a constant so that checksums of data holding checksums stay useful.
The index is a table with file, offset and length of every record, so documents
can be read in any order. A task that runs twice writes two files; the index
names only the one whose task was committed.

Defined results for odd input: a null text counts as empty and has the end id
alone; documents with a null id come first; repeated rows get a record each; an
empty table gives an empty index.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.llm.storage import materialize
from turnstile.session import new_work_folder
from turnstile.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
MASK = 0xA282EAD8
MAX_KNOWN = 1_000_000
ROWS_AT_ONCE = 2500
INDEX = "doc_id {id_type}, file string, part int, offset long, length long, first long, n_tokens long, id_bytes int"
PLACE = pa.schema(
    {"file": pa.string(), "part": pa.int32()}
    | dict.fromkeys(("offset", "length", "first", "n_tokens"), pa.int64())
    | {"id_bytes": pa.int32()}
)

# Ids of words by tokenizer; they outlive a task, as Python workers are reused.
_WORDS: dict[int, dict[str, bytes]] = {}


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record with its lengths and checksums."""
    length = len(data).to_bytes(8, "little")
    return b"".join(
        [length, masked_checksum(length).to_bytes(4, "little"), data, masked_checksum(data).to_bytes(4, "little")]
    )


def unframe(record: bytes) -> bytes:
    """The data of a record; an error if it is damaged."""
    length, data = record[:8], record[12:-4]
    if (
        int.from_bytes(length, "little") != len(data)
        or int.from_bytes(record[8:12], "little") != masked_checksum(length)
        or int.from_bytes(record[-4:], "little") != masked_checksum(data)
    ):
        raise ValueError("damaged record: its length or a checksum is wrong")
    return data


class TextEncoder:
    """Token ids of whole texts, by a tokenizer given as JSON.

    Most tokenizers of whole words drop white space, so each word has the same
    ids everywhere; such words are encoded once and kept. Any other tokenizer
    gets the whole text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark already gives every core a task; a thread pool in each would only add to the work.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = _WORDS.setdefault(zlib.crc32(definition.encode()), {"": b""})
        probe = ["It's", "a1,", "(B)", "été.", "-x"]
        ids = b"".join(map(self._ids, probe))
        spaces = (" ", "  ", "\n", "\t", "\r\n", "\v", "\f")
        self.by_word = all(self._ids(space.join(probe) + space) == ids for space in spaces)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # A special token between words keeps their ids apart when many are encoded at once.
        self.separator = special[-1] if special else None

    def _ids(self, text: str) -> bytes:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, self.dtype).tobytes()

    def _encode_words(self, words: list[str], at_once: int = 1000) -> list[bytes]:
        encoded = []
        for i in range(0, len(words), at_once):
            some = words[i : i + at_once]
            if not self.separator or any(self.separator[:2] in word for word in some):
                encoded += map(self._ids, some)
                continue
            data = self._ids(self.separator.join([*some, ""]))
            cut = self.tokenizer.token_to_id(self.separator)
            size = self.dtype.itemsize
            ends = (np.flatnonzero(np.frombuffer(data, self.dtype) == cut) * size).tolist()
            encoded += [data[a:b] for a, b in zip([0, *[end + size for end in ends]], ends)]
        return encoded

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian numbers; a null text has none."""
        texts = texts.fill_null("")
        if not self.by_word:
            return [self._ids(text) for text in texts.to_pylist()]
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.words]
        encoded = dict(zip(new, self._encode_words(new)))
        parts = [encoded[word] if word in encoded else self.words[word] for word in distinct]
        if len(self.words) < MAX_KNOWN:
            self.words.update(encoded)
        # Lay the ids of the distinct words out in the order of the texts.
        pool = np.frombuffer(b"".join(parts), self.dtype)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.dtype.itemsize
        order = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        shift = (np.cumsum(sizes) - sizes)[order] - ends[:-1]
        ids = pool[np.arange(ends[-1]) + np.repeat(shift, sizes[order])]
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")


def write_records(documents: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Write the token ids of every document, ``end_id`` appended, and return the index.

    ``folder`` must be reachable from every executor; any file system that Arrow
    knows will do. ``start`` counts the ids of all documents before this one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder, part = TextEncoder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        offset = first = 0
        with system.open_output_stream(f"{path}/{name}") as file:
            while batch is not None:
                for begin in range(0, len(batch), ROWS_AT_ONCE):
                    some, rows = batch.slice(begin, ROWS_AT_ONCE), []
                    for ids in encoder.encode(some["text"]):
                        record, count = frame(ids + end), len(ids) // len(end) + 1
                        file.write(record)
                        rows.append((name, part, offset, len(record), first, count, len(end)))
                        offset, first = offset + len(record), first + count
                    places = [pa.array(column, kind) for column, kind in zip(zip(*rows), PLACE.types)]
                    yield pa.RecordBatch.from_arrays([some["doc_id"], *places], ["doc_id", *PLACE.names])
                batch = next(batches, None)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = materialize(ordered.mapInArrow(write, INDEX.format(id_type=kind)), "record-index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "part").select("*", (F.col("before") + F.col("first")).alias("start")).drop("before", "first", "part")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists: its ``doc_id`` and ``start``, and the ``ids``.

    ``ids`` is binary, with four little-endian bytes for each token.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        name = file = None
        for batch in batches:
            ids = []
            for own, offset, length, size in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length", "id_bytes"))):
                if own != name:
                    if file:
                        file.close()
                    name, file = own, system.open_input_file(f"{path}/{own}")
                file.seek(offset)
                ids.append(np.frombuffer(unframe(file.read(length)), f"<u{size}").astype("<u4").tobytes())
            columns = [batch["doc_id"], batch["start"], pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
        if file:
            file.close()

    kind = index.schema["doc_id"].dataType.simpleString()
    ordered = index.repartition("file").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, f"doc_id {kind}, start long, ids binary")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back and summarise each."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    records = new_work_folder(spark, "token-records")
    index = write_records(read_table(spark, folder, "documents"), records, definition, end_id=2)
    return read_records(index, records).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
