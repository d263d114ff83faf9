"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents left so far and the folder of the
input tables.  What a stage returns is stored as Parquet and read again as the
next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadlens.llm.decontamination import without_leaks
from leadlens.llm.mixing import draw
from leadlens.llm.near_duplicates import near_duplicate_groups
from leadlens.llm.quality_rules import keep_content
from leadlens.llm.token_files import read_documents, write_tokens
from leadlens.llm.joins import with_size_checked
from leadlens.sources.scratch import new_folder, stage
from leadlens.sources.tables import read_table

#: Vocabulary file in the folder that TOKENIZER_DIR names, and the id that ends a document.
VOCABULARY, END_ID = "word_bpe_49k.json", 2


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repetitive or mostly boilerplate."""
    return keep_content(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicate_groups(docs)
    dropped = stage(groups.where("doc_id != component_id").select("doc_id"), "duplicates")
    return docs.join(with_size_checked(dropped), "doc_id", "left_anti").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target shares of the tokens."""
    return draw(docs).where("drawn").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; return each document's place in them and its checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_documents(write_tokens(docs, vocabulary, new_folder(spark, "tokens"), END_ID))


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("decontamination", decontaminate),
          ("mixing", mix), ("token files", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
