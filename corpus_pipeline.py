"""Turn a table of documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the one before kept;
all but the last return the columns of ``docs``. Between stages the documents are
written to the shared folder and read again, so a lost executor never costs more
than the current stage. ``tables_dir`` also holds the labels that the toxicity
model learns from; the environment variable TOKENIZER_DIR names the tokenizer's folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pollwise.llm.fingerprints import one_of_each
from pollwise.llm.lines import without_repeated_lines
from pollwise.llm.mixing import mixed_documents
from pollwise.llm.packing import packed_documents
from pollwise.llm.toxicity import fit_toxicity, without_toxic
from pollwise.session import written_once
from pollwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that score as toxic."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without lines that repeat an earlier line; the documents stay."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs, shingle_words=3, most_bits=2)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, up to twice."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written_once(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
