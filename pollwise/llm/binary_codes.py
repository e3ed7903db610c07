"""Find near-duplicate vectors through binary codes made by iterative quantisation.

A rotation learnt from a bounded sample turns each vector into balanced bits, so
that close vectors differ in few. The codes are cut into segments with a table
each; a vector looks up every value within one bit of each of its segments.
What the tables return is checked by the whole code, then by the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.vectors import dot, usable_vectors
from pollwise.operators.clusters import connected_components
from pollwise.session import written_once

LEAST_COSINE = 0.95
SEGMENTS, SEGMENT_BITS = 4, 16
#: Most differing bits of 64; two vectors at the least cosine differ in 6.5 on average.
MOST_BITS = 20
SAMPLE_ROWS = 20_000


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 50, seed: int = 42) -> np.ndarray:
    """The projection onto ``bits`` directions whose signs lose least: principal axes, then the best rotation."""
    _, _, axes = np.linalg.svd(vectors, full_matrices=False)
    axes = axes[:bits].T
    flat = vectors @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def close_codes(codes: DataFrame) -> DataFrame:
    """Pairs (id, anchor) of ``codes`` (id, code) that meet in a table and differ in MOST_BITS at most."""
    mask = (1 << SEGMENT_BITS) - 1
    cut = [F.shiftright("code", SEGMENT_BITS * s).bitwiseAND(F.lit(mask)) for s in range(SEGMENTS)]
    entry = lambda s, value: (value + (s << SEGMENT_BITS)).cast("int")
    tables = codes.select("id", "code", F.explode(F.array(*(entry(s, cut[s]) for s in range(SEGMENTS)))).alias("entry"))
    balls = [entry(s, cut[s].bitwiseXOR(F.lit(flip))) for s in range(SEGMENTS) for flip in [0, *(1 << b for b in range(SEGMENT_BITS))]]
    probes = codes.select(F.col("id").alias("other"), F.col("code").alias("other_code"), F.explode(F.array(*balls)).alias("entry"))
    # Both sides are shuffled: one row of codes makes many of either, so the size of codes says nothing about what a broadcast would hold.
    return (
        tables.hint("merge").join(probes, "entry").where("id != other")
        .where(F.bit_count(F.col("code").bitwiseXOR(F.col("other_code"))) <= MOST_BITS)
        .select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("anchor")).distinct()
    )


def near_vectors(rows: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Per row of ``rows`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors link at a cosine of ``least_cosine`` or more. component_id is the smallest
    vec_id reachable, kept says that this is the vector itself. Equal vectors go
    through the search as one. Unusable vectors (see usable_vectors) link with nothing.
    """
    spark = rows.sparkSession
    usable = usable_vectors(rows)
    distinct = written_once(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("norm", F.sqrt(dot("embedding", "embedding"))), "vectors")
    share = min(1.0, SAMPLE_ROWS / max(1, distinct.count()))
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("embedding").collect()
    vectors = np.array([row["embedding"] for row in sample], float)
    if len(vectors):
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        turn = spark.sparkContext.broadcast(learn_rotation(vectors, SEGMENTS * SEGMENT_BITS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float)
            bits = np.zeros((len(x), 64), bool)
            if len(x):
                signs = x @ turn.value > 0
                bits[:, : signs.shape[1]] = signs
            code = np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(code)], names=["id", "code"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    codes = written_once(distinct.select("id", "embedding").mapInArrow(encode, f"id {kind}, code long"), "vector-codes")
    pairs = close_codes(codes)
    other = distinct.select(F.col("id").alias("anchor"), F.col("embedding").alias("vector"), F.col("norm").alias("length"), F.col("copies").alias("more"))
    links = written_once(
        pairs.join(distinct, "id").join(other, "anchor")
        .where(dot("embedding", "vector") / (F.col("norm") * F.col("length")) >= least_cosine)
        .select("id", "anchor", "copies", "more"), "vector-links")
    counted = (
        links.select("id", F.col("more").alias("n")).unionByName(links.select(F.col("anchor").alias("id"), F.col("copies").alias("n")))
        .groupBy("id").agg(F.sum("n").alias("others"))
    )
    found = (
        distinct.join(counted, "id", "left").join(connected_components(links), "id", "left")
        .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("label", "id").alias("label"))
    )
    linked = usable.join(found, "embedding").select(F.col("vec_id").alias("id"), "links", "label").distinct()
    return (
        rows.select("vec_id").join(linked, F.col("vec_id") == F.col("id"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("label", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
