"""Scores documents for quality by labelling their lines.

A linear-chain conditional random field gives each line its chance of being
good, from the line and its neighbours.  A document's quality is the mean of
those chances, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import crf
from leadlens.llm.lines import line_features, train
from leadlens.llm.text import pieces, texts
from leadlens.sources.tables import read_table


def score_documents(docs: DataFrame, model: crf.Model) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, higher is better) and ``bad_lines`` for every row of ``docs``.

    ``bad_lines`` counts the lines that are likelier bad than good.  An empty
    or null text scores what the model gives an empty line.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            features, sizes, lengths = line_features(texts(batch.column("text")))
            good, _ = crf.marginals(model, model.scores(features), lengths)
            begins, weights = np.cumsum(lengths) - lengths, np.maximum(sizes, 1)
            score = np.add.reduceat(good * weights, begins) / np.add.reduceat(weights, begins)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.clip(score, 0, 1)),
                 pa.array(np.add.reduceat(good < 0.5, begins, dtype=np.int64))], ["doc_id", "score", "bad_lines"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, bad_lines long")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels.

    Documents whose id has a CRC-32 of remainder 1 by 3 are held out: the model
    never sees their labels, so they measure its accuracy.
    """
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scores = score_documents(docs, train(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias(
        "predicted"), "bad_lines")
