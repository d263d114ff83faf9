"""Words, word shingles and their hashes, computed inside Arrow tasks.

A word is a run of characters other than the space and the control characters
9 to 13, which is how ``bytes.split`` cuts UTF-8 text.  A shingle is the hash
of five words in a row.  Hashes have 64 bits, so two different shingles of a
corpus of a billion documents meet with a chance of about one in a million.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes of text that a task works on at once.
PIECE_BYTES = 2 ** 20
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F], np.uint64)


# A word's hash is a polynomial over codes of its bytes, taken from running sums over the whole text.  Powers of the
# polynomial's odd base and of its inverse come from two small tables each, for the low and the high part of a place.
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(1).integers(1, 2 ** 64, 256, np.uint64)
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_STEP = 2 ** 16


def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.array([1, *[factor] * (_STEP - 1)], np.uint64))

    return powers(base), powers(pow(base, _STEP, 2 ** 64))


_POWERS, _INVERSES = _power_tables(_BASE), _power_tables(pow(_BASE, -1, 2 ** 64))


def texts(column: pa.Array) -> Iterator[bytes | None]:
    """The column's strings as UTF-8 bytes, one at a time."""
    return (value.as_py() for value in column.cast(pa.large_binary()))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``PIECE_BYTES`` of text each.

    What a task derives from its texts then takes the same memory however many
    rows a batch has.  A longer text keeps its row to itself or to few others.
    After each batch Arrow and the C library give back what they no longer use,
    which a worker that waits for its next task would else keep.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
        begins = np.flatnonzero(np.diff(piece, prepend=-1))
        for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)
        pa.default_memory_pool().release_unused()
        if _trim:
            _trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, begin and end of each word of a text, in order."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BLANK[data]
    begins = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    sums = np.zeros(len(data) + 1, np.uint64)
    for first in range(0, len(data), _STEP):
        part = _CODES[data[first:first + _STEP]] * _POWERS[0][:len(data) - first]
        sums[first + 1:first + 1 + len(part)] = part * _POWERS[1][first // _STEP]
    np.cumsum(sums, out=sums)
    hashes = mix((sums[ends] - sums[begins]) * _INVERSES[0][begins % _STEP] * _INVERSES[1][begins // _STEP])
    return hashes, begins, ends


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word of a text, in order."""
    return find_words(text)[0]


def shingles(text: bytes) -> np.ndarray:
    """Hash of each run of five words, in text order.

    Fewer than five words make one shingle of the whole sequence; no words
    make none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(len(hashes), SHINGLE_WORDS)
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total += hashes[i:len(hashes) - width + 1 + i] * _FACTORS[i]
    return mix(total)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingles of a text whose letters A-Z are lower-cased."""
    return np.unique(shingles((text or b"").lower()))
