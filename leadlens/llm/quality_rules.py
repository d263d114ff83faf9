"""Keeps documents that are mostly content, by rules on words and lines.

A document fails outright if it is very short or mostly repeats itself.  The
rest is decided by its lines: a linear-chain conditional random field marks
each as content or boilerplate (Viterbi decoding), and a document stays if
content makes up enough of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlens.llm import crf
from leadlens.llm.lines import line_features, train
from leadlens.llm.text import pieces, texts
from leadlens.sources.tables import read_table

FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of words
LEAST_CONTENT = 0.5
SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
_CONTINUES = bytes(range(0x80, 0xC0))

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pair = np.unique(word[:-1] * len(numbers) + word[1:], return_inverse=True)[1]
    _, run, times = np.unique(pair[:-1] * len(numbers) + word[2:], return_inverse=True, return_counts=True)
    again = times[run] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= again
    return int(inside.sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).translate(None, _CONTINUES)), len(text.translate(None, _NOT_SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def judge(column: pa.Array, model: crf.Model) -> list[np.ndarray]:
    """The columns of ``RESULT`` after ``doc_id`` for a batch of texts."""
    whole = [text or b"" for text in texts(column)]
    words, chars, symbols, lines, repeats = np.array([measures(text) for text in whole], np.int64).reshape(-1, 5).T
    features, sizes, lengths = line_features(whole)
    begins = np.cumsum(lengths) - lengths
    content = crf.best_states(model, model.scores(features), lengths) == 1
    share = np.add.reduceat(content * sizes, begins) / np.maximum(np.add.reduceat(sizes, begins), 1)
    failed = (words < FEWEST_WORDS) | (100 * repeats > MOST_REPEATED * words)
    return [words, chars, symbols, lines, repeats, failed, share, ~failed & (share >= LEAST_CONTENT)]


def judge_documents(docs: DataFrame, model: crf.Model) -> DataFrame:
    """Apply the rules to every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns the measures behind the verdict, ``content_share`` (the share of
    text in content lines) and ``kept``.  A null or empty text has no words
    and fails.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, judge(batch.column("text"), model))],
                [field.split()[0] for field in RESULT.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(judged, RESULT)


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The field learns from ``labels`` (``doc_id``, ``quality``).
    """
    model = train(docs, labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(judge(batch.column("text"), model)[-1]))

    return docs.mapInArrow(kept, docs.schema)


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, base, "documents")
    return judge_documents(docs, train(docs, read_table(spark, base, "labels")))
