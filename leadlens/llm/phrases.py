"""Phrases whose words occur together more often than apart, for each language.

A phrase has two to four words.  Every word begins one window: the word and the
three after it, padded where a sentence or clause ends.  Only these longest
windows are counted.  Each run of words is the beginning of exactly one window,
so a ROLLUP over the window's columns sums the counts of all shorter phrases,
down to the number of words of the language.

Most runs of two or three words are rare, and no frequent phrase holds a rare
run.  Sieves of fixed size therefore mark the runs that may be frequent, and a
window ends before a run that is not marked.  Runs that share a mark let some
rare ones through, so the sieves save work without changing what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.text import mix, pieces, texts
from leadlens.sources.scratch import stage
from leadlens.sources.tables import read_table

LONGEST = 4
#: Occurrences that make a phrase frequent, and phrases listed for each language.
FREQUENT, LISTED = 30, 2000
#: A phrase goes if a longer one has this percentage of its occurrences.
COVERED = 80
#: A sieve has 2 ** 27 marks, which take 16 MB in each task.
SIEVE_BITS = 27
#: Words counted together in a task.
COUNTED_TOGETHER = 3_000_000

_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_ENDS = b".,;:!?\n\v\f\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_NORMAL = bytes.maketrans(_UPPER + _ENDS, _UPPER.lower() + b"." * len(_ENDS))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def collocations(docs: DataFrame, frequent: int = FREQUENT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of each language of ``docs`` (``text``, ``lang``; other columns are ignored).

    Letters A-Z are lower-cased.  Phrases of at least ``frequent`` occurrences
    are cut in two at each place; the score ``2000000 * a / (l + r)``, rounded
    down, compares the phrase's occurrences with those of its parts, and the
    cut with the lowest score counts (the first of equal ones).  A phrase that
    mostly occurs within a longer frequent one is left out.  Equal scores are
    ordered by occurrences, then by the phrase's bytes.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``.  Rows without ``lang`` belong to ``und``; null
    and empty texts have no words.  Repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = _phrase_counts(docs, frequent)
    phrases = counts.where("size > 0").select("lang", "phrase", "size", "a")
    candidates = phrases.where("size > 1")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"))
    parts = phrases.select("lang", "phrase", "a")
    scored = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(
        parts.toDF("lang", "rest", "r"), ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div "
                              "(cast(l as decimal(19,0)) + r)").alias("score"), "cut", "l", "r")).alias("best"))
    within = reduce(DataFrame.unionByName, (
        candidates.where(F.col("size") > width).select(
            "lang", F.explode(_runs(width)).alias("phrase"), F.col("a").alias("longer"))
        for width in range(2, LONGEST))).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED} * a")
    best = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    # With the limit right on the row number, Spark cuts each task's rows before they meet.
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def _runs(width: int):
    """All runs of ``width`` words within ``phrase``."""
    return F.expr(f"transform(sequence(0, size - {width}), "
                  f"i -> concat_ws(' ', slice(split(phrase, ' '), i + 1, {width})))")


def _phrase_counts(docs: DataFrame, frequent: int) -> DataFrame:
    """Occurrences ``a`` of every frequent phrase, by ``size``; size 0 holds the words of each language."""
    sieves = [_sieve(docs, frequent, [])]
    sieves.append(_sieve(docs, frequent, sieves[:]))
    windows = docs.mapInArrow(lambda batches: _windows(batches, sieves),
                              ", ".join(["lang string", *(f"{word} string" for word in _WORDS), "n long"]))
    # A sum over a shorter beginning has nulls from its size on; padded windows would repeat it at greater sizes.
    rolled = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("a"), F.grouping_id().alias("rolled")).select(
        "lang", F.concat_ws(" ", *_WORDS).alias("phrase"), "a",
        F.expr(f"{LONGEST} - bit_count(rolled)").cast("int").alias("size"),
        F.size(F.array_compact(F.array(*_WORDS))).alias("words"))
    return stage(rolled.where(f"size = words and lang is not null and (size = 0 or a >= {frequent})").drop("words"),
                 "phrases")


def _sieve(docs: DataFrame, frequent: int, shorter: list[np.ndarray]) -> np.ndarray:
    """Marks for runs of two words, or of one more than the ``shorter`` sieves cover.

    One bit for each bucket of runs, set where the bucket has ``frequent`` runs or more.
    """
    full = docs.mapInArrow(lambda batches: _run_buckets(batches, shorter), "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).where(F.col("n") >= frequent)
    # Spark's bitmaps of 4096 bytes begin with the number 1.
    parts = full.groupBy(F.expr("bitmap_bucket_number(bucket + 1) - 1").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bucket + 1))").alias("bits")).toArrow()
    bits = np.zeros((2 ** SIEVE_BITS // (8 * 4096), 4096), np.uint8)
    for part, found in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def _runs_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, vocabulary and word numbers of many texts together; number 0 stands between clauses."""
    held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    size = 0
    for batch in pieces(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text"))):
            # No word holds a full stop, so it can stand for the end of a clause.
            words = (text or b"").translate(_NORMAL).replace(b".", b" . ").split()
            numbers, rows = held.setdefault(lang, ({b".": 0}, [np.zeros(LONGEST, np.int64)]))
            rows.append(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)))
            rows.append(np.zeros(1, np.int64))
            size += len(words)
            if size >= COUNTED_TOGETHER:
                yield from _emptied(held)
                size = 0
    yield from _emptied(held)


def _emptied(held: dict) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    while held:
        lang, (numbers, rows) = held.popitem()
        yield lang, list(numbers), np.concatenate([*rows, np.zeros(LONGEST, np.int64)])


class _Runs:
    """Where a run of words of each length may begin, by the sieves so far."""

    def __init__(self, lang: str, vocabulary: list[bytes], words: np.ndarray, sieves: list[np.ndarray]):
        self.words, self.own = words, np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        self.begins = [words > 0]
        for sieve in sieves:
            at, buckets = self.next_buckets()
            self.begins.append(np.zeros(len(words), bool))
            self.begins[-1][at] = (sieve[buckets >> 3] >> (buckets & 7).astype(np.uint8)) & 1

    def next(self) -> np.ndarray:
        """Places where both shorter runs of a run one word longer may be frequent."""
        both = self.begins[-1].copy()
        both[:-1] &= self.begins[-1][1:]
        return both

    def next_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """These places, and the bucket of the longer run at each."""
        at = np.flatnonzero(self.next())
        total = np.full(len(at), self.own)
        for i in range(len(self.begins) + 1):
            total += self.hashes[self.words[at + i]] * _FACTORS[i]
        return at, (mix(total) >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def _run_buckets(batches: Iterator[pa.RecordBatch], shorter: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for run in _runs_of_words(batches):
        found, n = np.unique(_Runs(*run, shorter).next_buckets()[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["bucket", "n"])


def _windows(batches: Iterator[pa.RecordBatch], sieves: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, vocabulary, words in _runs_of_words(batches):
        runs = _Runs(lang, vocabulary, words, sieves)
        reaches = [*runs.begins[1:], runs.next()]
        begins = np.flatnonzero(words)
        columns = [words[begins], *(np.where(reach[begins], words[begins + i], 0) for i, reach in enumerate(reaches, 1))]
        # Number the pairs of columns first, so that a whole window fits into 64 bits.
        halves = [np.unique(columns[i] * len(vocabulary) + columns[i + 1], return_inverse=True)[1]
                  for i in range(0, LONGEST, 2)]
        _, at, n = np.unique(halves[0] * len(words) + halves[1], return_index=True, return_counts=True)
        named = pa.array([None, *vocabulary[1:]], pa.binary()).view(pa.string())
        for first in range(0, len(at), 100_000):
            part = slice(first, first + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at[part]), pa.string()), *(named.take(pa.array(column[at[part]])) for column in columns),
                 pa.array(n[part])], ["lang", *_WORDS, "n"])


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The best phrases of each language of the ``documents`` table."""
    return collocations(read_table(spark, base, "documents"))
