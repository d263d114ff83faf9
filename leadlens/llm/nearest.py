"""Nearest vectors by inner product, through a join of matrix blocks.

Queries and candidates are dealt over strips of bounded size, and each pair of
strips is a tile that one task multiplies.  A tile first takes the product of
the vectors rounded to 8-bit integers.  What rounding took from a vector is
known, so each product lies within known bounds of the true one.  A candidate
whose upper bound is under the lower bounds of enough others is ruled out; the
rest are multiplied again in double precision.  The tiles' lists for a query are
merged one after another through heaps, which hold no more than one result.

The result is exact: rounding decides how many products are taken twice, not
which vectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

NEIGHBOURS = 20
#: Vector components in a strip of queries or candidates.
STRIP_COMPONENTS = 2_000_000
#: Products held at once within a tile, and pairs multiplied again at once.
PRODUCTS, PAIRS = 4_000_000, 50_000


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  A
    query is never its own neighbour, whichever rows carry its id.  Vectors that
    are null, zero or hold a null or non-finite component take no part, nor do
    rows without ``vec_id``.  Vectors of different length are not compared.  Of
    vectors of one length with the same ``vec_id`` only the greatest counts.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    product in double precision; equal ones are ordered by ``vec_id``.
    """
    queries, candidates = _usable(queries), _usable(candidates)
    rows, columns = _strips(queries), _strips(candidates)
    left = queries.select(_strip(rows).alias("row"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"),
                          "vec_id", "vector")
    right = candidates.select(F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"),
                              _strip(columns).alias("column"), "vec_id", "vector")
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(
        lambda own, others: _tile(own, others, k), "query_id long, vec_ids array<long>, scores array<double>")
    return tiles.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        lambda batches: _merged(batches, k), "query_id long, rank int, vec_id long, score double")


def _usable(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return vectors.where("vec_id is not null and exists(vector, x -> x != 0) and "
                         "forall(vector, x -> x is not null and abs(x) < double('infinity'))")


def _strips(vectors: DataFrame) -> int:
    components = vectors.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    return components // STRIP_COMPONENTS + 1


def _strip(count: int):
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


class _Rounded:
    """Vectors of one length as 8-bit integers, with what rounding took from them.

    All are scaled by ``unit`` first, so that large components don't overflow.
    """

    def __init__(self, vectors: np.ndarray, unit: float):
        scaled = vectors / unit
        step = np.abs(scaled).max(axis=1, keepdims=True) / 127
        self.whole = np.rint(scaled / np.maximum(step, 1e-300)).astype(np.int8)
        rounded = self.whole * step
        self.step = step[:, 0].astype(np.float32)
        # The products below are taken in single precision; its error is part of the bounds.
        slack = 1e-7 * (vectors.shape[1] + 8) * np.linalg.norm(scaled, axis=1) + 1e-18
        self.norm = (np.linalg.norm(rounded, axis=1) + slack).astype(np.float32)
        self.lost = (np.linalg.norm(scaled - rounded, axis=1) + slack).astype(np.float32)


def _matrix(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows of one length, one row for each id."""
    table = table.filter(pc.equal(pc.list_value_length(table["vector"]), length))
    ids = table["vec_id"].to_numpy()
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, length) + 0.0  # no negative zeros
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    if (ids[1:] == ids[:-1]).any():
        greatest = {i: max(range(*span), key=lambda row: vectors[row].tolist()) for i, span in _spans(ids)}
        ids, vectors = np.array(list(greatest)), vectors[list(greatest.values())]
    return ids, vectors


def _spans(ids: np.ndarray) -> Iterator[tuple[int, tuple[int, int]]]:
    begins = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    for first, end in zip(begins, [*begins[1:], len(ids)]):
        yield ids[first], (first, end)


def _tile(own: pa.Table, others: pa.Table, k: int) -> pa.Table:
    found = []
    for length in pc.unique(pc.list_value_length(own["vector"])).to_pylist():
        found += _products(*_matrix(own, length), *_first_copies(*_matrix(others, length), k + 1), k)
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 3, (
        pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())))], ["query_id", "vec_ids", "scores"])


def _first_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors the ``count`` smallest ids; the others have as many equals before them and are never found."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8)))[:, 0]
    group = np.unique(whole, return_inverse=True)[1]
    order = np.argsort(group, kind="stable")  # ids ascend within a group
    sizes = np.bincount(group)
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = np.sort(order[place < count])
    return ids[kept], vectors[kept]


def _products(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    if not len(ids) or not len(query_ids):
        return
    unit = max(np.abs(queries).max(), np.abs(vectors).max())
    left, right = _Rounded(queries, unit), _Rounded(vectors, unit)
    candidates = right.whole.T.astype(np.float32)
    together = max(1, PRODUCTS // len(ids))
    for first in range(0, len(query_ids), together):
        part = slice(first, first + together)
        # Whole numbers of this size multiply exactly in single precision, and much faster than as integers.
        near = left.whole[part].astype(np.float32) @ candidates
        near *= left.step[part, None]
        near *= right.step
        error = left.lost[part, None] * (right.norm + right.lost) + left.norm[part, None] * right.lost
        near[query_ids[part, None] == ids] = -np.inf
        low = near - error
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf, np.float32)
        near += error
        row, column = np.nonzero((near >= least[:, None]) & (near > -np.inf))
        score = np.concatenate([np.empty(0), *(
            (queries[first + row[at:at + PAIRS]] * vectors[column[at:at + PAIRS]]).sum(axis=1)
            for at in range(0, len(row), PAIRS))])
        order = np.lexsort((ids[column], -score, row))
        begins = np.searchsorted(row[order], np.arange(len(near) + 1))
        for i, (begin, end) in enumerate(zip(begins, begins[1:])):
            best = order[begin:min(end, begin + k)]
            if len(best):
                yield query_ids[first + i], ids[column[best]], score[best]


def _merged(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge the sorted lists of each query, which come one after another."""
    lists = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3))))
    rows = []
    for query, own in groupby(lists, key=itemgetter(0)):
        best: list[tuple[float, int]] = []
        for _, ids, scores in own:
            best = list(islice(merge(best, ((-score, i) for score, i in zip(scores, ids))), k))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
        if len(rows) >= 50_000:
            yield _ranked(rows)
            rows = []
    yield _ranked(rows)


def _ranked(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                      ["query_id", "rank", "vec_id", "score"])


def neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The nearest vectors of every twentieth row of ``embeddings``, searched for among all rows."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
