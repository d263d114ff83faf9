"""Features of a text's lines, and line models trained from labelled documents.

Labels belong to whole documents.  A line first takes its document's label.
Then lines of bad documents that look like those of good ones are relabelled,
so that the field learns where within a document good and bad lines meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm import crf
from leadlens.llm.text import texts

#: Labelled documents that a model learns from, and the most lines one of them may have.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 200

_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,;:!?'\"()-", b" \t\v\f\r", b"!?", b"{}[]=_/\\")
_IS_KIND = np.zeros((len(_KINDS), 256), bool)
for _i, _kind in enumerate(_KINDS):
    _IS_KIND[_i, list(_kind)] = True
OWN_FEATURES = len(_KINDS) + 6


def line_features(documents: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, the lines' sizes in bytes, and the number of lines of each document.

    A document without such a line counts as one empty line.  A line's
    features are its own and those of the lines before and after it.
    """
    lines, repeated, counts = [], [], []
    for text in documents:
        own = [line for line in (text or b"").split(b"\n") if line.strip()] or [b""]
        seen: set[bytes] = set()
        for line in own:
            repeated.append(line in seen)
            seen.add(line)
        lines += own
        counts.append(len(own))
    lengths = np.array(counts, np.int64)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    own = np.zeros((len(lines), OWN_FEATURES))
    if len(lines):
        flat = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
        begins = np.cumsum(sizes + 1) - sizes - 1
        for i in range(len(_KINDS)):
            own[:, i] = np.add.reduceat(_IS_KIND[i][flat], begins, dtype=np.int64)
        blank = _IS_KIND[4][flat] | (flat == 10)
        words = np.add.reduceat(~blank & np.roll(blank, 1), begins, dtype=np.int64)
        own[:, len(_KINDS)] = np.add.reduceat(flat >= 128, begins, dtype=np.int64)
        own[:, :len(_KINDS) + 1] /= np.maximum(sizes, 1)[:, None]
        own[:, 2] = np.minimum(own[:, 2] * 5, 1)
        own[:, -5] = np.log1p(sizes) / 8
        own[:, -4] = np.minimum(sizes / np.maximum(words, 1) / 10, 3)
        own[:, -3] = repeated
        own[:, -2] = np.isin(flat[np.maximum(begins + sizes - 1, 0)], list(b".!?\"'"))
        own[:, -1] = sizes > 0
    ends = np.cumsum(lengths)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[ends - lengths] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), sizes, lengths


def train(docs: DataFrame, labels: DataFrame, steps: int = 300) -> crf.Model:
    """Fit a line model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  At most
    ``TRAINING_DOCUMENTS`` labelled documents are used, half of each label
    where there are enough, picked by a hash of their id, and no more than two
    of one label for each of the other; those with more than
    ``TRAINING_LINES`` lines are passed over.  Without labels of both kinds
    the model calls every line good.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    picked = [known.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        TRAINING_DOCUMENTS // 2) for kind in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").mapInArrow(
        _training_rows, "doc_id long, quality int, lines int, sizes binary, features binary").toArrow()
    if len(set(rows["quality"].to_pylist())) < 2:
        return crf.Model(np.append(np.zeros(3 * OWN_FEATURES), 20.0), np.zeros((2, 2)))
    rows = rows.sort_by("doc_id")
    bad = rows["quality"].to_numpy() == 0
    most = 2 * min(bad.sum(), (~bad).sum())
    rows = rows.filter(np.where(bad, np.cumsum(bad), np.cumsum(~bad)) <= most)
    lengths = rows["lines"].to_numpy().astype(np.int64)
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(lengths.sum(), -1)
    features = features.astype(float)
    label = np.repeat(rows["quality"].to_numpy(), lengths).astype(np.int64)
    alone = np.ones(len(label), np.int64)
    plain = crf.fit(features, label, alone, steps)
    looks_good = features @ plain.weights > 0
    sizes = np.frombuffer(b"".join(rows["sizes"].to_pylist()), np.int64)
    begins = np.cumsum(lengths) - lengths
    worst = np.add.reduceat(np.where(looks_good, 0, sizes), begins) == 0  # a bad document keeps at least one bad line
    return crf.fit(features, np.where(looks_good & ~np.repeat(worst, lengths), 1, label), lengths, steps)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc_id, quality, text in zip(batch.column("doc_id").to_pylist(), batch.column("quality").to_pylist(),
                                         texts(batch.column("text"))):
            if (text or b"").count(b"\n") < TRAINING_LINES:
                features, sizes, _ = line_features([text])
                found.append((doc_id, quality, len(sizes), sizes.tobytes(), features.astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 5, (
                pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["doc_id", "quality", "lines", "sizes", "features"])
