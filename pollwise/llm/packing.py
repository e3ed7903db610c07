"""Pack tokenised documents into training sequences of bounded length.

Only the lengths of the pieces decide how they pack, and there are no more of
them than a sequence has tokens. So the plan is made from the number of pieces of
each length: one pattern of lengths at a time, used for as many sequences as the
pieces last. Its size depends on the sequence length, not on the corpus. Each
machine then looks up where its pieces go.
"""

from __future__ import annotations

import string
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pollwise.llm.common import sum_before
from pollwise.session import written_once

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces of one length that are ranked within one task.
PART_ROWS = 50_000
#: Words whose ids a worker keeps; beyond that it starts afresh.
KNOWN_WORDS = 1_000_000
MARKS = string.punctuation.replace("'", "").encode()


class WordIds(dict):
    """Token ids of single words, as little-endian unsigned 32-bit numbers.

    The tokenizer lower-cases, never joins what white space divides, and divides
    letters and digits from marks that follow them, so words are looked up in
    lower case and without closing marks. Strings of special tokens are plain text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalnum() and b"'" not in word:
            ids = self[stem] + self[word[len(stem):]]
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per document its pieces of at most ``most`` tokens: doc_id, piece, start, length, ids_crc32.

    ``tokenizer_file`` defines a tokenizer that lower-cases and drops white space.
    Each document ends with ``end_id``; a null or empty text is that token alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(definition.value)
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1)):
                ids = known.of_text(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * most)):
                    part = ids[at : at + 4 * most]
                    pieces.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*pieces, strict=True)) if pieces else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = StructType([
        docs.schema["doc_id"], StructField("piece", IntegerType()),
        *(StructField(name, LongType()) for name in ("start", "length", "ids_crc32"))])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, schema)


def best_two_fit(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Patterns that pack ``counts`` pieces of each length: (number of sequences, lengths).

    A sequence starts with the longest piece left and takes the longest that fits
    until none does. Then, as long as that fills it better, its shortest piece makes
    way for the two pieces that together fill the widened gap best.
    """
    left = np.zeros(most + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    every, patterns = np.arange(most + 1), []

    def longest() -> np.ndarray:
        """For each size, the longest piece left that is no longer; 0: none."""
        return np.maximum.accumulate(np.where(left > 0, every, 0))

    while (top := int(longest()[-1])) > 0:
        chosen, gap = [], most
        while top > 0:
            fitting = min(int(left[top]), gap // top)
            chosen += [top] * fitting
            gap -= top * fitting
            left[top] -= fitting
            top = int(longest()[gap])
        while gap and len(chosen) > 1:
            least, fits = chosen[-1], longest()
            first = every[1 : gap + least][left[1 : gap + least] > 0]
            second = fits[np.minimum(gap + least - first, first)]
            alone = (second == first) & (left[first] < 2)
            second = np.where(alone, fits[first - 1], second)
            both = np.where(second > 0, first + second, 0)
            if not len(both) or both.max() <= least:
                break
            best = int(both.argmax())
            pair = [int(first[best]), int(second[best])]
            left[least] += 1
            left[pair[0]] -= 1
            left[pair[1]] -= 1
            gap += least - sum(pair)
            chosen = sorted([*chosen[:-1], *pair], reverse=True)
        need = Counter(chosen)
        more = min(int(left[length]) // count for length, count in need.items())
        for length, count in need.items():
            left[length] -= more * count
        patterns.append((more + 1, chosen))
    return patterns


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, ...).

    Every piece gets a place; pieces fill a sequence from 0 on without gaps.
    Repeated rows are pieces of their own.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    used, runs, sequence = Counter(), [], 0
    for times, lengths in best_two_fit(counts, most):
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    plan = spark.sparkContext.broadcast(np.array(sorted(runs), np.int64).reshape(-1, 4))
    parts = max(1, sum(counts.values()) // PART_ROWS)
    ranked = sum_before(
        pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))).withColumn("_one", F.lit(1)),
        "length", "_part", ["doc_id", "piece"], "_one", "_rank",
    ).select(*pieces.columns, "_rank")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, sequence_id, offset = plan.value.T
        begins = np.searchsorted(length, np.arange(most + 2))
        for frame in frames:
            run = np.zeros(len(frame), np.int64)
            lengths, ranks = frame["length"].to_numpy(), frame["_rank"].to_numpy()
            for one in np.unique(lengths):
                rows, begin, end = lengths == one, begins[one], begins[one + 1]
                run[rows] = begin + np.searchsorted(first[begin:end], ranks[rows], "right") - 1
            yield frame.drop(columns="_rank").assign(
                sequence_id=sequence_id[run] + ranks - first[run], offset=offset[run])

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInPandas(place, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``most`` tokens."""
    return pack(written_once(tokenised_pieces(docs, tokenizer_file, most, end_id), "pieces"), most)
