"""Token files against the tokenizer itself, and the pipeline's last stage on little data."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from leadlens.llm.token_files import TokenFile, read_documents, write_tokens
from tests.llm.frames import DOCS, documents, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "It's o'clock!'s ... (a)_b- 'tis", "é!́ ≮ K İ ΣΣ", "a<|endoftext|>b",
       "<|ENDOFTEXT|>", "x y z\x1cq", "\U0001f600\U0001f600 12ab34", "don't-stop,now;ok", "word " * 5000]


def test_round_trip_is_exact(spark, tmp_path):
    texts = ODD + [" ".join(words(i, i * 7)) for i in range(60)]
    files = write_tokens(documents(spark, texts), VOCABULARY, str(tmp_path), 2, length=64)
    tokenizer, at, expected = Tokenizer.from_file(VOCABULARY), 0, {}
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected[i] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert {row[0]: tuple(row)[1:] for row in read_documents(files).collect()} == expected
    first = TokenFile(files.orderBy("first_doc").first().file)
    ids, mask = first.sequence(first.rows - 1)
    assert len(ids) == 64 and len(mask) == 64 and not ids.flags.owndata


def test_empty_table_makes_no_file(spark, tmp_path):
    files = write_tokens(spark.createDataFrame([], DOCS), VOCABULARY, str(tmp_path), 2)
    assert files.count() == 0 and read_documents(files).collect() == []


def test_pipeline_runs(spark, data_root):
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and sum(row.n_tokens for row in rows) == max(row.start + row.n_tokens for row in rows)
