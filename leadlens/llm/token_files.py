"""Training sequences of token ids in Arrow files, open to random access without copying.

Documents are encoded in the order of their ids, each followed by an end id,
and the ids are cut into rows of equal length.  A file holds batches of rows,
each a fixed-size list of ids beside a mask that is false only for the filling
at the file's end.  Files are memory-mapped: a row's place follows from its
number, and reading it copies nothing.  Ids take two bytes where the
vocabulary allows.  Beside each file lies an index of its documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm.files import create, locate
from leadlens.llm.text import find_words, pieces, texts
from leadlens.sources.scratch import new_folder, stage
from leadlens.sources.tables import read_table

SEQUENCE = 2048
ROWS = 256
#: Chunks of text, and ids of theirs, that a worker remembers; they take about 25 MB.
CACHED_CHUNKS, CACHED_IDS = 600_000, 3_000_000
FILES = "file string, first_doc long, n_tokens long"
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

# Punctuation between letters, digits, spaces or text ends is always cut off by tokenizers that split words from
# punctuation; parting it here lets the cache hold plain words.
_PUNCTUATION = re.compile(rb"(?<![^a-z0-9\s])([!-&(-/:-@\[-^`{-~]++)(?![^a-z0-9\s])")


class Encoder:
    """Encodes texts with a tokenizer that drops white space and lower-cases, remembering chunks it has met.

    Such a tokenizer treats chunks between spaces independently, so a text's
    ids are those of its chunks in a row.  Chunks are known by their 64-bit
    hashes.  A text that may hold special tokens is encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 2 ** 16 else np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.known, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, self.type)

    def _learn(self, places: np.ndarray, hashes: np.ndarray, chunks: list[bytes]) -> None:
        """Insert new chunks at their places among the known hashes, which ascend."""
        ids: list[np.ndarray] = []
        for first in range(0, len(chunks), 2048):  # what the tokenizer returns takes far more memory than the ids
            found = self.tokenizer.encode_batch_fast([chunk.decode() for chunk in chunks[first:first + 2048]],
                                                     add_special_tokens=False)
            ids += [np.array(one.ids, self.type) for one in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.known = np.insert(self.known, places, hashes)
        self.begins = np.insert(self.begins, places, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, documents: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > CACHED_CHUNKS or len(self.ids) > CACHED_IDS:
            self._forget()
        special = [b"<|" in text for text in documents]
        parted = [b"" if whole else _PUNCTUATION.sub(rb" \1 ", text.lower()) for text, whole in zip(documents, special)]
        joined = b" ".join(parted)
        hashes, begins, ends = find_words(joined)
        distinct, first, chunk = np.unique(hashes, return_index=True, return_inverse=True)
        places = np.searchsorted(self.known, distinct)
        new = np.searchsorted(self.known, distinct, "right") == places
        if new.any():
            self._learn(places[new], distinct[new], [joined[begins[i]:ends[i]] for i in first[new]])
            places = np.searchsorted(self.known, distinct)
        row = places[chunk]
        sizes = self.sizes[row]
        until = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begins[row] - until[:-1], sizes) + np.arange(until[-1])]
        ends_of_texts = np.searchsorted(begins, np.cumsum([len(text) + 1 for text in parted]))
        own = np.split(ids, until[ends_of_texts][:-1])
        return [np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.type) if whole else part
                for text, whole, part in zip(documents, special, own)]


@cache
def _encoder(path: str) -> Encoder:
    """The encoder that a worker keeps between tasks, which share most of their chunks."""
    return Encoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int, length: int = SEQUENCE) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files of ``length`` ids a row.

    ``tokenizer`` is the path of a lower-casing, space-dropping tokenizer file
    that all tasks can read.  Files follow the order of ``doc_id``, rows
    without one first; a null text is empty and has only its end id.  Returns
    ``file``, ``first_doc`` and ``n_tokens``, one row per file; an empty table
    makes no file.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sink = _encoder(tokenizer), None
        for batch in pieces(batches):
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = encoder.encode([text or b"" for text in texts(part.column("text"))])
                sink = sink or _Sink(folder, encoder.type, length)
                sink.add(part.column("doc_id"), ids, end_id)
        if sink:
            yield pa.RecordBatch.from_pylist([sink.close()], pa.schema(
                [("file", pa.string()), ("first_doc", pa.int64()), ("n_tokens", pa.int64())]))

    return stage(ordered.mapInArrow(write, FILES), "token_files")


class _Sink:
    """Writes one file and its index."""

    def __init__(self, folder: str, kind: np.dtype, length: int):
        self.length, self.kind = length, kind
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.path, system, inner = create(folder, ".arrow")
        self.file = pa.ipc.new_file(system.open_output_stream(inner), self.schema)
        self.index = pa.ipc.new_file(system.open_output_stream(inner + ".index"), INDEX)
        self.held, self.waiting, self.total, self.first = [], 0, 0, None

    def add(self, doc_ids: pa.Array, ids: list[np.ndarray], end_id: int) -> None:
        self.first = doc_ids[0].as_py() if self.total == 0 else self.first
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
        starts = self.total + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(sizes)], schema=INDEX))
        end = np.array([end_id], self.kind)
        self.held += [part for one in ids for part in (one, end)]
        self.total += int(sizes.sum())
        self.waiting += int(sizes.sum())
        if self.waiting >= ROWS * self.length:
            flat = np.concatenate(self.held)
            whole = len(flat) // (ROWS * self.length) * ROWS * self.length
            for first in range(0, whole, ROWS * self.length):
                self._write(flat[first:first + ROWS * self.length], ROWS * self.length)
            self.held, self.waiting = [flat[whole:]], len(flat) - whole

    def _write(self, flat: np.ndarray, real: int) -> None:
        ids = pa.FixedSizeListArray.from_arrays(pa.array(flat), self.length)
        mask = pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(flat)) < real), self.length)
        self.file.write_batch(pa.RecordBatch.from_arrays([ids, mask], schema=self.schema))

    def close(self) -> dict:
        if self.waiting:
            flat = np.concatenate(self.held)
            self._write(np.pad(flat, (0, -len(flat) % self.length)), len(flat))
        self.file.close()
        self.index.close()
        return {"file": self.path, "first_doc": self.first, "n_tokens": self.total}


class TokenFile:
    """A token file: ``rows`` sequences, each open by its number."""

    def __init__(self, path: str):
        system, inner = locate(path)
        local = system.type_name == "local"
        self.file = pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))
        self.index = pa.ipc.open_file(system.open_input_file(inner + ".index"))
        self.length = self.file.schema.field("ids").type.list_size
        last = self.file.get_batch(self.file.num_record_batches - 1)
        self.rows = (self.file.num_record_batches - 1) * ROWS + last.num_rows

    def sequence(self, row: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one row; the ids are a view of the file."""
        batch, at = self.file.get_batch(row // ROWS), row % ROWS
        return batch.column("ids")[at].values.to_numpy(), batch.column("mask")[at].values

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, start and token ids of each document, one batch of rows in memory at a time."""
        held, first, batch = np.empty(0, np.uint16), 0, 0
        for number in range(self.index.num_record_batches):
            columns = self.index.get_batch(number).to_pydict()
            for doc_id, start, size in zip(*columns.values()):
                parts = [held[start - first:start - first + size]]
                while first + len(held) < start + size:
                    first += len(held)
                    held = self.file.get_batch(batch).column("ids").flatten().to_numpy()
                    batch += 1
                    parts.append(held[max(0, start - first):start + size - first])
                yield doc_id, start, np.concatenate(parts)


def read_documents(files: DataFrame) -> DataFrame:
    """Read every document back from the files that ``write_tokens`` returned.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian
    32-bit numbers.
    """
    # One row per file, so this list is as short as the list of a table's files.
    made = files.orderBy(F.asc_nulls_first("first_doc")).collect()
    before = np.cumsum([0, *(row.n_tokens for row in made)]).tolist()
    listed = files.sparkSession.createDataFrame([(row.file, at) for row, at in zip(made, before)], "file string, base long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*batch.to_pydict().values()):
                rows = [(doc_id, base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in TokenFile(path).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return listed.repartition(max(1, len(made)), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts, places and checksums of all documents, read back from their token files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_tokens(read_table(spark, base, "documents"), tokenizer, new_folder(spark, "tokens"), 2))
