"""Finds benchmark items that leaked into documents.

The question is containment: how many of a short item's five-word shingles
occur in a document that may be thousands of times longer.  Comparing min-hash
signatures of both sides fails there, because the long side's minima almost
never belong to the item.  So only the item is reduced to its smallest shingle
hashes, and these are looked up among all shingles of the document.  Items are
partitioned by size, and each partition keeps as many minima as it needs: an
item of which 80 % is present loses all of ``k`` minima with a chance of at
most ``0.2 ** k``.  Each hit is verified with the item's full shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlens.llm.text import pieces, shingle_set, texts
from leadlens.sources.scratch import stage
from leadlens.sources.tables import read_table

#: Bytes of items searched for in one pass over the documents, which bounds what a task holds of them.
ITEM_BYTES_TOGETHER = 20_000_000
CONTAINMENT = 0.8
#: Up to this many shingles: minima kept.  0.2 ** 20 is one in 10 ** 14.
MINIMA = ((32, 12), (256, 16), (None, 20))


class ItemIndex:
    """The shingle minima of a block of items, and their full sets to verify with."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [item_id for item_id, _ in items]
        self.sets = [shingle_set(text) for _, text in items]
        minima, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for owner, found in enumerate(self.sets):
            kept = next(k for size, k in MINIMA if size is None or len(found) <= size)
            minima.append(found[:kept])
            owners.append(np.full(len(minima[-1]), owner))
        order = np.argsort(np.concatenate(minima), kind="stable")
        self.minima, self.owners = np.concatenate(minima)[order], np.concatenate(owners)[order]

    def contained(self, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items of which enough is in the shingle set ``found``: id, shared shingles, shingles of the item."""
        low, high = np.searchsorted(found, self.minima), np.searchsorted(found, self.minima, "right")
        for owner in np.unique(self.owners[low < high]):
            item = self.sets[owner]
            shared = int((np.searchsorted(found, item, "right") > np.searchsorted(found, item)).sum())
            if shared >= CONTAINMENT * len(item):
                yield self.ids[owner], shared, len(item)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the benchmark items that each document contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  One row per document and item of
    which at least 80 % of the distinct shingles occur in the document:
    ``doc_id``, ``item_id``, ``shared`` and ``item_shingles``.  Empty items
    and empty documents match nothing.  An item of fewer than five words is a
    single shingle, which only a document of exactly those words has.  Items
    are searched for in blocks of bounded size, each in one pass over the
    documents; an item larger than a block has a pass of its own.
    """
    docs, found = docs.select("doc_id", "text"), None
    for index in _blocks(benchmark):
        leaks = docs.mapInArrow(_searcher(index), "doc_id long, item_id long, shared long, item_shingles long")
        found = leaks if found is None else found.union(leaks)
    return found


def _blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all items that are not empty, at least one; each holds as many items as fit together."""
    items = benchmark.where("text rlike '[^ \\\\t-\\\\r]'").select("item_id", "text").distinct()
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        text = text.encode()
        if block and size + len(text) > ITEM_BYTES_TOGETHER:
            yield ItemIndex(block)
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield ItemIndex(block)


def _searcher(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [(doc_id, *leak) for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                                             texts(batch.column("text")))
                     for leak in index.contained(shingle_set(text))]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] if found else
                                             [pa.array([], pa.int64())] * 4,
                                             ["doc_id", "item_id", "shared", "item_shingles"])

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item.

    Each row is judged by its own text, so ``doc_id`` may be null or repeated.
    """
    left = None
    for index in _blocks(benchmark):
        # Storing what is left between passes keeps a task from holding several blocks.
        left = (docs if left is None else stage(left, "without_leaks")).mapInArrow(_keeper(index), docs.schema)
    return left


def _keeper(index: ItemIndex):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array([next(index.contained(shingle_set(text)), None) is None
                                         for text in texts(batch.column("text"))], pa.bool_()))

    return keep


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Leaks of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
