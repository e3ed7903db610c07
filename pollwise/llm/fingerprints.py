"""Group near-duplicate documents by SimHash fingerprints.

Fingerprints of few differing bits are found through one table: every fingerprint
enters it under its own value and each value that differs in one bit. Two
fingerprints up to two bits apart share such an entry, whichever bits differ, and
an entry never holds more than 65 fingerprints.
So no entry grows with the corpus, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pollwise.llm.common import with_row_keys
from pollwise.operators.clusters import connected_components
from pollwise.session import written_once

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
#: Shingles whose bits are counted at once.
AT_ONCE = 65_536


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit fingerprint of a text: each bit is set if most shingle hashes set it.

    Words are divided by ASCII white space, A-Z in lower case. A text of fewer words
    than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: max(0, len(words) - shingle_words)] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    ones, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), AT_ONCE):
        part = [hashed(joined[a:b], seed) for a, b in zip(starts[at : at + AT_ONCE], stops[at : at + AT_ONCE], strict=True)]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every whole text; null counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py() or b"", shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, schema)


def close_fingerprints(found: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (fingerprint, other) that join all distinct ``found`` fingerprints at most ``most_bits`` apart.

    ``most_bits`` is 0 or 2: then all in one entry are within that distance of each
    other, and linking them to the first is enough. Full distances are checked.
    """
    if most_bits not in (0, 2):
        raise ValueError("most_bits must be 0 or 2")
    bits = range(64 if most_bits else 0)
    near = F.array("fingerprint", *(F.col("fingerprint").bitwiseXOR(F.lit((1 << bit) - (1 << 64 if bit == 63 else 0))) for bit in bits))
    entries = found.select("fingerprint").distinct().select("fingerprint", F.explode(near).alias("entry"))
    return (
        entries.groupBy("entry").agg(F.collect_list("fingerprint").alias("met")).where("size(met) > 1")
        .select(F.array_min("met").alias("other"), F.explode("met").alias("fingerprint"))
        .where("fingerprint != other").where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= most_bits)
        .select("fingerprint", "other").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id reachable through links. Copies share one
    fingerprint, so only one row for each distinct fingerprint takes part in linking.
    """
    found = written_once(fingerprints(docs, shingle_words), "fingerprints")
    firsts = written_once(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    links = (
        close_fingerprints(firsts, most_bits).join(firsts, "fingerprint").withColumnRenamed("first", "id")
        .join(firsts.select(F.col("fingerprint").alias("other"), F.col("first").alias("anchor")), "other")
    )
    labels = connected_components(links).withColumnRenamed("id", "first")
    groups = firsts.join(labels, "first", "left").select("fingerprint", F.coalesce("label", "first").alias("component_id"))
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id stays.

    Rows are documents of their own, also without a doc_id or with one that others have.
    """
    rows = with_row_keys(docs)
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, most_bits)
    keep = found.where("doc_id = component_id").select(F.col("doc_id.nth").alias("_nth"))
    return rows.withColumn("_nth", F.col("_row.nth")).join(keep, "_nth", "left_semi").select(*docs.columns)
