"""The operators applied to whole tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.binary_codes import near_vectors
from pollwise.llm.fingerprints import near_duplicates
from pollwise.llm.language_model import score_texts
from pollwise.llm.lines import repeated_lines
from pollwise.llm.mixing import mix_sources, words_taken
from pollwise.llm.neighbour_graph import nearest_vectors
from pollwise.llm.packing import packed_documents
from pollwise.llm.phrases import collocations
from pollwise.llm.quality import site_quality
from pollwise.llm.repeats import without_repeats
from pollwise.llm.token_counts import token_counts
from pollwise.llm.toxicity import fit_toxicity, score_toxicity
from pollwise.sources.tables import read_table

#: Tokens of the context that documents should fit in.
CONTEXT_TOKENS = 2048


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all documents by source weight takes."""
    taken = words_taken(mix_sources(read_table(spark, tables_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a model that never saw a quarter of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = score_toxicity(docs, fit_toxicity(docs, labels, "toxic", ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"), "passages")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, by its text, its source and its source's language section."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return site_quality(docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")), labels)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under language models that never saw a seventh of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each embedding belongs to."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of a document that repeats an earlier line, exactly or but for two characters."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur elsewhere too."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, whether a context of 2048 holds it, and how many of its bytes fit.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_counts(read_table(spark, tables_dir, "documents"), tokenizer, CONTEXT_TOKENS)
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "n_fitting")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
