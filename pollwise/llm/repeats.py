"""Remove long passages that occur more than once in the corpus, by suffix arrays per shard.

Every string of WIDTH bytes has an anchor: the smallest hash among its short
substrings. Equal strings have equal anchors, so a stretch of text whose strings
share an anchor needs comparing only with stretches of that anchor, and with itself
if the anchor lies in it twice. Most anchors occur once, and stretches that are equal throughout are counted by their digest.
Only what is left is sorted, in shards that hold all stretches of their anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.common import sent_if_small
from pollwise.llm.suffixes import repeated_starts
from pollwise.session import written_once

WIDTH = 200
GRAM = 32
#: Stretches sorted in one shard, about; anchors with more than this are compared string by string.
SHARD_STRETCHES = 5_000
#: Bytes of one text whose anchors are found at once.
AT_ONCE = 4_000_000


def anchors(text: bytes, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each string of ``width`` bytes in a text of at least that length, and the hashes they are chosen from."""
    part = np.frombuffer(text, np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        part = part[:-size] | part[size:] << np.uint64(8 * size)
    mixed = np.zeros(len(text) - GRAM + 1, np.uint64)
    for at in range(0, GRAM, 8):
        mixed = (mixed ^ part[at : at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    hashes, window, size = mixed.view(np.int64), width - GRAM + 1, 1
    while 2 * size <= window:
        mixed = np.minimum(mixed[:-size], mixed[size:])
        size *= 2
    rest = window - size
    return np.minimum(mixed[: len(mixed) - rest], mixed[rest:]).view(np.int64), hashes


def _stretches(text: bytes, width: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor, first string, number of strings, digest, places of the anchor) of each stretch with one anchor."""
    for at in range(0, len(text) - width + 1, AT_ONCE):
        found, hashes = anchors(text[at : at + AT_ONCE + width - 1], width)
        cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        for begin, end, anchor in zip(cuts.tolist(), [*cuts[1:].tolist(), len(found)], found[cuts].tolist(), strict=True):
            piece = text[at + begin : at + end + width - 1]
            places = np.count_nonzero(hashes[begin : end + width - GRAM] == anchor)
            yield anchor, at + begin, end - begin, xxhash.xxh64_intdigest(piece) - (1 << 63), places


def _spans(flags: np.ndarray) -> tuple[list[int], list[int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2].tolist(), edges[1::2].tolist()


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, same (a hash of the text), begin, end of strings of ``width`` bytes that also start elsewhere.

    ``begin`` and ``end`` bound where in the text's bytes such strings start.
    """
    whole = docs.select("doc_id", F.xxhash64("text").alias("same"), F.col("text").cast("binary").alias("bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(2)):
                found = list(_stretches(text.as_py(), width))
                parts += found
                rows += [row] * len(found)
            columns = np.array(parts, np.int64).reshape(-1, 5).T
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, np.ascontiguousarray(columns))],
                names=["doc_id", "same", "anchor", "begin", "strings", "digest", "places"])

    stretches = written_once(
        whole.where(F.length("bytes") >= width).mapInArrow(scan, f"doc_id {kind}, same long, anchor long, begin long, strings long, digest long, places long"), "stretches")
    shared = written_once(
        stretches.groupBy("anchor")
        .agg(F.sum("places").alias("places"), ((F.min("digest") == F.max("digest")) & (F.count("*") > 1)).alias("equal"))
        .where("places > 1").drop("places"), "stretches")
    met = written_once(stretches.drop("places").join(sent_if_small(shared), "anchor"), "stretches")
    equal = met.where("equal").select("doc_id", "same", "begin", (F.col("begin") + F.col("strings")).alias("end"))

    kinds = written_once(
        met.where("not equal").groupBy("anchor", "digest")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "same", "begin", "strings")).alias("at")).select("anchor", "digest", "n", "at.*"), "stretches")
    shards = max(1, kinds.count() // SHARD_STRETCHES)
    large = written_once(kinds.groupBy("anchor").count().where(F.col("count") > SHARD_STRETCHES).select("anchor"), "stretches")

    def pieces(how: str) -> DataFrame:
        """The bytes of one stretch of each kind, of anchors with many kinds or of the others."""
        wanted = kinds.join(sent_if_small(large), "anchor", how)
        wanted = sent_if_small(wanted.withColumnsRenamed({"doc_id": "id", "same": "hash"}))
        return whole.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("same") == F.col("hash"))).select(
            "anchor", "digest", "n", F.expr(f"substring(bytes, int(begin) + 1, int(strings) + {width - 1})").alias("piece"))

    def sort(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(["anchor", "digest"])  # from rows that repeat a document
        flags = repeated_starts(shard["piece"].tolist(), width)
        spans = [_spans(found | (n > 1)) for found, n in zip(flags, shard["n"], strict=True)]
        return pd.DataFrame({"anchor": shard["anchor"], "digest": shard["digest"], "first": [s[0] for s in spans], "last": [s[1] for s in spans]})

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, n, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = [hashlib.blake2b(piece[at : at + width], digest_size=16).digest() for at in range(len(piece) - width + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * len(found)), pa.array([digest] * len(found)), pa.array([n] * len(found)), pa.array(range(len(found)), pa.int64()), pa.array(found)],
                    names=["anchor", "digest", "n", "first", "string"])

    sorted_spans = (
        pieces("left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .applyInPandas(sort, "anchor long, digest long, first array<long>, last array<long>")
        .select("anchor", "digest", F.explode(F.arrays_zip("first", "last")).alias("span")).select("anchor", "digest", "span.*")
    )
    single = written_once(
        pieces("left_semi").mapInArrow(strings, "anchor long, digest long, n long, first long, string binary")
        .dropDuplicates(["anchor", "digest", "first"]), "stretches")
    often = single.groupBy("string").agg(F.sum("n").alias("total")).where("total > 1")
    string_spans = single.join(often, "string").select("anchor", "digest", "first", (F.col("first") + 1).alias("last"))
    spans = written_once(sorted_spans.unionByName(string_spans), "stretches")
    mixed = met.where("not equal").join(spans, ["anchor", "digest"]).select(
        "doc_id", "same", (F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last")).alias("end"))
    return equal.unionByName(mixed)


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept, the bytes that stay.

    Removed is each byte that a string of ``width`` bytes covers which also starts
    elsewhere in the corpus, the same text included; all occurrences go. Null texts
    are empty. Repeated rows are documents of their own, so their texts repeat; so are
    rows without a doc_id.
    """
    spans = repeated_spans(docs.select("doc_id", "text"), width)
    # Equal rows (same id and text) found each other's spans; once each is enough.
    spans = written_once(
        spans.distinct().groupBy("doc_id", "same").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
        .select(F.col("doc_id").alias("id"), "same", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, begins, ends in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                text, kept, at, spans = text or b"", [], 0, 0
                for begin, end in zip(begins or [], ends or [], strict=True):
                    if begin > at or not spans:
                        kept.append(text[at:begin])
                        spans += 1
                    at = max(at, end + width - 1)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), spans, kept))
            n_bytes, removed, n_spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    text = docs.select("doc_id", "text").alias("d")
    joined = text.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("d.text") == F.col("same")), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", F.col("text").cast("binary"), "begins", "ends").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
