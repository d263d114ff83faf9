"""Line models: decoding against all paths, rule measures against plain Python, held-out accuracy."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pyarrow as pa

from leadlens.llm import crf
from leadlens.llm.quality_classifier import document_quality, score_documents
from leadlens.llm.quality_rules import judge_documents, keep_content, measures
from leadlens.llm.text import PIECE_BYTES, pieces
from tests.llm.frames import documents


def test_decoding_matches_all_paths():
    rng = np.random.default_rng(1)
    model = crf.Model(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([4, 1, 6, 0, 3])
    scores = model.scores(rng.normal(size=(lengths.sum(), 3)))
    good, _ = crf.marginals(model, scores, lengths)
    states, at = crf.best_states(model, scores, lengths), 0
    for length in lengths:
        own = scores[at:at + length]
        paths = {path: sum(own[i, s] for i, s in enumerate(path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:]))
                 for path in itertools.product((0, 1), repeat=int(length))}
        total = sum(map(np.exp, paths.values()))
        for i in range(length):
            assert np.isclose(good[at + i], sum(np.exp(v) for path, v in paths.items() if path[i]) / total)
        assert tuple(states[at:at + length]) == max(paths, key=paths.get)
        at += length


def test_measures_of_odd_texts():
    for text in ("", " \n\t", "a b a b a b c", "é#é $x y\n\nrow\nrow\n row", "x\x1cy z " * 40, "a a a a"):
        found = re.findall("[^\x20\x09-\x0D]+", text)
        runs = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        again = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert measures(text.encode()) == (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)),
                                           sum(line in lines[:i] for i, line in enumerate(lines)), len(again)), text


def test_pieces_hold_every_row_once_and_little_text():
    sizes = [0, None, 10, PIECE_BYTES // 2, PIECE_BYTES // 2, 3 * PIECE_BYTES, 1, None, 5]
    batch = pa.RecordBatch.from_pydict({"n": list(range(len(sizes))),
                                        "text": [None if size is None else "x" * size for size in sizes]})
    cut = list(pieces(iter([batch.slice(0, 0), batch, batch.slice(1, 1)])))
    assert pa.Table.from_batches(cut) == pa.Table.from_batches([batch, batch.slice(1, 1)])
    for piece in cut:
        held = [len(text or "") for text in piece["text"].to_pylist()]
        assert sum(held) - max(held) < PIECE_BYTES


def test_odd_rows_are_judged_and_scored(spark):
    docs = documents(spark, [None, "", "\n\n", "good words here " * 3, "one line\n" * 300, "x" * 200_000])
    model = crf.Model(np.append(np.zeros(39), 1.0), np.zeros((2, 2)))
    judged = {row.doc_id: row for row in judge_documents(docs, model).collect()}
    assert len(judged) == 6 and not any(row.kept for row in judged.values())
    assert all(0 <= row.score <= 1 for row in score_documents(docs, model).collect())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = keep_content(docs.limit(0), labels)
    assert kept.columns == docs.columns and kept.collect() == []


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet")).select("doc_id", "quality")
    rows = document_quality(spark, base).where("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows)
