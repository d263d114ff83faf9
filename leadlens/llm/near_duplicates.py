"""Groups of documents that share most of their five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of 0.8 or
more.  Links are found with parity sketches.  A document's shingles are dealt
over a row of cells, and a cell holds the XOR of its shingles' hashes.  One
shingle that only one of two documents has changes one cell, so the number of
cells that differ (the Hamming distance of the sketches) is at most the size
of the sets' symmetric difference.  Linked documents differ by at most ``D``
shingles, and by the pigeonhole principle they share a cell among the first
``D + 1`` of each, whatever common order the cells are taken in.  Each further
cell taken on both sides is one more that they must share.  A join on those
cells finds every link, their count rules out documents that only share a
passage, and an exact comparison of the sets confirms the rest.

A large group of edited copies holds many documents that share most cells and
still differ too much.  Each document therefore has a second sketch of single
parity bits.  The join compares those before it emits a pair: their Hamming
distance, too, is at most the size of the symmetric difference.

Cells made only of widespread passages come last in that order.  The counts
behind it decide how much work the join has, never what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.joins import salted_left_join, with_size_checked
from leadlens.llm.text import mix, pieces, shingle_set, texts
from leadlens.operators.graphs import connected_components
from leadlens.sources.scratch import stage
from leadlens.sources.tables import read_table

#: Shingles counted together in a task, and how many widespread ones the order of cells regards.
COUNTED_TOGETHER = 1_000_000
WIDESPREAD = 200_000
SMALLEST_SKETCH = 6
#: One further cell for so many shingles.
SPARE = 16
#: 64-bit words of the sketch of parity bits.
BIT_WORDS = 16


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find the groups of near-duplicate texts.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct
    shingles) and ``component_id``, the smallest ``doc_id`` that links lead
    to.  A text of fewer than five words is one shingle.  A null or blank text
    has none and forms a group of its own, as does a row without ``doc_id``.
    """
    docs = docs.select("doc_id", "text")
    common = _widespread(docs)
    sketches = stage(docs.mapInArrow(lambda batches: _sketches(batches, common),
                                     "doc_id long, n_shingles long, digest binary, cells array<long>, "
                                     "bits array<long>"), "sketches")
    # Equal sets are one node from here on, named by the smallest doc_id.
    named = sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id != last_id").drop("last_id")
    members = stage(salted_left_join(sketches.drop("cells", "bits"), named, "digest").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "members")
    copies = stage(members.where("doc_id != first_id").select("doc_id"), "copies")
    distinct = sketches.where("digest is not null and doc_id is not null").join(with_size_checked(copies), "doc_id",
                                                                                "left_anti")
    cell = Window.partitionBy("cell")
    shared = distinct.select("doc_id", F.explode("cells").alias("cell")).select(
        "cell", "doc_id", F.min("doc_id").over(cell).alias("hub"), F.max("doc_id").over(cell).alias("last"))
    shared = stage(shared.where("hub != last").drop("last"), "shared_cells")

    # First compare every document of a cell with the cell's smallest one, which settles groups of copies in linear
    # time.  A pair's meetings are then spread over several such partners, so fewer are asked for.  Then compare whatever
    # is still apart.
    sizes = members.where("doc_id = first_id").select("doc_id", "n_shingles")
    tried = stage(_likely(shared.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")),
                          sizes, 4 * SPARE), "pairs")
    links = _confirmed(docs, tried)
    groups = connected_components(links)
    apart = _still_apart(shared, groups, tried, distinct.select("doc_id", "n_shingles", "bits"))
    links = links.union(_confirmed(docs, apart))
    groups = connected_components(links)
    return members.join(groups, members.first_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def _likely(meetings: DataFrame, sizes: DataFrame, spare: int) -> DataFrame:
    """Pairs ``a``, ``b`` of similar size that meet as often as linked sets must; ``meetings`` has a row for each cell."""
    counted = meetings.groupBy("a", "b").agg(F.count("*").alias("cells"))
    return counted.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b").where(
        f"100 * least(size_a, size_b) >= 80 * greatest(size_a, size_b) and "
        f"cells > least(size_a, size_b) div {spare}").select("a", "b")


def _still_apart(shared: DataFrame, groups: DataFrame, tried: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs that may link, share enough cells, lie in different groups and were not compared yet."""
    placed = shared.join(groups, shared.doc_id == groups.node, "left").select(
        "cell", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    mixed = placed.groupBy("cell").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    placed = stage(placed.join(mixed.select("cell"), "cell", "left_semi"), "placed_cells").join(sketches, "doc_id")
    left = placed.select("cell", *(F.col(name).alias(f"{name}_a") for name in ("doc_id", "group", "n_shingles", "bits")))
    right = placed.select("cell", *(F.col(name).alias(f"{name}_b") for name in ("doc_id", "group", "n_shingles", "bits")))
    met = left.join(right, "cell").where(
        "doc_id_a < doc_id_b and group_a != group_b and "
        "100 * least(n_shingles_a, n_shingles_b) >= 80 * greatest(n_shingles_a, n_shingles_b)").where(
        9 * _bits_apart() <= F.col("n_shingles_a") + F.col("n_shingles_b"))
    pairs = met.groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).agg(
        F.count("*").alias("cells"), F.min(F.least("n_shingles_a", "n_shingles_b")).alias("size")).where(
        f"cells > size div {SPARE}").select("a", "b")
    return stage(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")


def _bits_apart() -> Column:
    """Hamming distance of ``bits_a`` and ``bits_b``."""
    return reduce(add, (F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BIT_WORDS)))


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    named = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = docs.join(with_size_checked(named), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, items array<long>")
    sets = stage(sets, "sets")
    both = F.size(F.array_intersect("items_a", "items_b"))
    return stage(pairs.join(sets.toDF("b", "items_b"), "b").join(sets.toDF("a", "items_a"), "a").select(
        "a", "b", both.alias("both"), (F.size("items_a") + F.size("items_b")).alias("total")).where(
        "100 * both >= 80 * (total - both)").select("a", "b"), "confirmed")


def _widespread(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that occur in many documents, sorted, with the magnitude of their counts."""
    counted = docs.mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where("n >= 16").orderBy(F.desc("n"), "shingle").limit(WIDESPREAD).toArrow()
    found = rows["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], np.log2(rows["n"].to_numpy().astype(float))[order].astype(np.int8)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counts() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    for batch in pieces(batches):
        for text in texts(batch.column("text")):
            held.append(shingle_set(text))
            size += len(held[-1])
            if size >= COUNTED_TOGETHER:
                yield counts()
                held, size = [], 0
    yield counts()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = [shingle_set(text) for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets)], ["doc_id", "items"])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = [shingle_set(text) for text in texts(batch.column("text"))]
        digests = [xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None for found in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
             _lists([join_cells(found, common) for found in sets]), _lists([parity_bits(found) for found in sets])],
            ["doc_id", "n_shingles", "digest", "cells", "bits"])


def parity_bits(found: np.ndarray) -> np.ndarray:
    """A sketch in which every shingle flips one bit."""
    flips = np.bincount((found % np.uint64(64 * BIT_WORDS)).astype(np.int64), minlength=64 * BIT_WORDS)
    return np.packbits((flips & 1).astype(bool)).view(np.uint64)


def join_cells(found: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The sketch cells under which a shingle set meets every set it may link to.

    A pair is looked for in the size band of its larger set; band ``i`` holds
    sizes from ``2**i`` on.  A set therefore also appears in the next band if a
    partner 1.25 times its size can lie there.
    """
    size = len(found)
    if not size:
        return np.empty(0, np.uint64)
    rank = np.zeros(size, np.int8)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], found), len(common[0]) - 1)
        rank = np.where(common[0][at] == found, common[1][at], rank)
    band, largest = size.bit_length() - 1, size * 5 // 4
    bands = [(band, min(largest, 2 ** (band + 1) - 1))]
    if largest >= 2 ** (band + 1):
        bands.append((band + 1, largest))
    # With a Jaccard similarity of 0.8, sets of a and b shingles differ by at most (a + b) / 9 of them.
    return np.concatenate([_first_cells(found, rank, i, (size + partner) // 9 + 1 + size // SPARE)
                           for i, partner in bands])


def _first_cells(found: np.ndarray, rank: np.ndarray, band: int, wanted: int) -> np.ndarray:
    bits = max(SMALLEST_SKETCH, band)
    cell = found >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    parity = np.bitwise_xor.reduceat(mix(found), starts)
    salt = np.uint64((band + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    named = mix(parity + mix(cell[starts] + salt))
    named = named[np.lexsort((named, np.minimum.reduceat(rank, starts)))][:wanted]
    if len(named) < wanted:  # cells without a shingle come last, by position
        empty = np.setdiff1d(np.arange(2 ** bits, dtype=np.uint64), cell[starts])[:wanted - len(named)]
        named = np.concatenate([named, mix(mix(empty + salt))])
    return named


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
