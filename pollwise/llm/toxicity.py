"""Find toxic passages by maximal scoring segments of token log-odds.

Each word has the log-odds of occurring in toxic rather than in clean text, under
a Dirichlet prior that holds rare words near zero. Inflected and compound words
may be rare each, so a word without clear evidence of its own takes that of its
beginning. Words with neither share one slightly negative score. A linear scan finds every maximal segment of
a text; how unlikely its score is in clean text of that length follows from the
extreme-value distribution of such scores.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from pollwise.llm.labelled import fit_logistic, labelled_sample

#: Weight of the prior, as a share of the observations.
PRIOR = 0.05
#: Standard deviations by which a word must lean to toxic text to be scored on its own.
CLEAR = 3.5
#: Least log-odds of a word that is scored on its own: common words of long toxic texts have less.
LEAST_ODDS = 1.5
#: Lengths of word beginnings in bytes, the longest first.
BEGINNINGS = (9, 8, 7, 6, 5)
SHORTEST = BEGINNINGS[-1]
#: What a word without evidence takes off a segment, at least.
LEAST_LOSS = 0.1
MOST_WORDS = 20_000
THRESHOLD = 0.3
SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


class ToxicityModel(NamedTuple):
    """Log-odds by word and of all others; scale and rate of scores in clean text; weights of the calibration."""

    words: dict[bytes, float]
    other: float
    scale: float = 1.0
    rate: float = 1.0
    weights: tuple[float, ...] = ()
    openings: frozenset[bytes] = frozenset()


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case, ASCII marks taken as white space."""
    return text.lower().translate(SPACED).split()


def word_odds(words: list[bytes], model: ToxicityModel) -> list[tuple[int, float]]:
    """Number and log-odds of the words with evidence, their own (a key ending in a blank) or their beginning's."""
    found = []
    for at, word in enumerate(words):
        if word[:SHORTEST] in model.openings:
            keys = (word + b" ", *(word[:n] for n in BEGINNINGS if len(word) >= n))
            found += [(at, odds) for odds in [next((model.words[key] for key in keys if key in model.words), None)] if odds]
    return found


def toxic_segments(words: list[bytes], model: ToxicityModel) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, score), in one pass over the words.

    Each new positive word joins the nearest earlier candidate from which the sum has
    risen, with all between, if that raises the sum. A candidate remembers the next
    one to look at, so the scan stays linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum after, next to look at
    total, last = 0.0, 0
    for at, score in word_odds(words, model):
        total += model.other * (at - last)
        begin, before, after = at, total, total + score
        total, last = after, at + 1
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= before:
                near = found[near][4]
            if near < 0 or found[near][3] >= after:
                break
            joined = near
            begin, _, before, _, near = found[joined]
            del found[joined:]
        found.append((begin, at + 1, before, after, near))
    return [(begin, end, after - before) for begin, end, before, after, _ in found]


def evidence(n_words: int, segments: list[tuple[int, int, float]], scale: float, rate: float) -> list[float]:
    """Minus the log of how often clean text of this length has so high a segment, for each segment."""
    return [scale * score - math.log(rate * n_words) for _, _, score in segments]


def _features(signs: list[float]) -> tuple[float, float, float]:
    top = max(signs, default=0.0)
    return float(bool(signs)), math.log1p(max(0.0, top)), math.log1p(sum(s for s in signs if s > 0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", allowed: Column | None = None) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents: words from three quarters, calibration from the rest."""
    sample = labelled_sample(docs, labels, label, allowed).persist()

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, mark in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                own = set(split_words(text.as_py()))
                seen[mark].update({word + b" " for word in own}.union(*({w[:n] for w in own if len(w) >= n} for n in BEGINNINGS)))
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array([part[word] for word in words], pa.int64()) for part in seen)], names=["word", "clean", "toxic"])

    seen = (
        sample.where("fold > 0").select(F.col("text").cast("binary"), "label").mapInArrow(present, "word binary, clean long, toxic long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    )
    whole = F.substring("word", -1, 1) == F.lit(b" ")
    n_toxic, n_clean = (float(n or 0) for n in seen.where(whole).agg(F.sum("toxic"), F.sum("clean")).first())
    prior = PRIOR * (F.col("toxic") + F.col("clean"))
    part = lambda column, n: F.log((F.col(column) + prior) / (n * (1 + PRIOR) + 1))
    odds = part("toxic", n_toxic) - part("clean", n_clean)
    lean = odds / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    clear = seen.select("word", "toxic", "clean", odds.alias("odds"), lean.alias("lean")).where((F.col("lean") >= CLEAR) & (F.col("odds") >= LEAST_ODDS))
    clear = clear.orderBy(F.desc("lean"), "word").limit(MOST_WORDS).collect()
    words = {bytes(row["word"]): row["odds"] for row in clear}
    own = [row for row in clear if row["word"].endswith(b" ")]
    rest_toxic = max(1, n_toxic - sum(row["toxic"] for row in own))
    rest_clean = max(1, n_clean - sum(row["clean"] for row in own))
    other = min(-LEAST_LOSS, math.log(rest_toxic / (n_toxic + 1)) - math.log(rest_clean / (n_clean + 1)))

    # Scores of clean text grow at the rate that solves E[exp(scale * score)] = 1.
    weight = np.array([rest_clean, *(row["clean"] + 0.01 for row in clear)])
    score = np.array([other, *words.values()])
    low, high = 1e-3, 20.0
    for _ in range(60):
        scale = (low + high) / 2
        if np.log(weight / weight.sum() @ np.exp(np.minimum(scale * score, 600))) > 0:
            high = scale
        else:
            low = scale

    openings = frozenset(key.rstrip()[:SHORTEST] for key in words)
    model = ToxicityModel(words, other, scale, openings=openings)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [split_words(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([
                pa.array([len(x) for x in split], pa.int64()),
                pa.array([[s[2] for s in toxic_segments(x, model)] for x in split], pa.list_(pa.float64())),
                batch.column(1)], names=["n", "scores", "label"])

    held = sample.where("fold = 0").select(F.col("text").cast("binary"), "label").mapInArrow(
        scan, "n long, scores array<double>, label int").collect()
    clean = [(row["n"], max(row["scores"], default=0.0)) for row in held if row["label"] == 0 and row["n"]]
    rate = max(1e-6, len(clean) / max(1e-9, sum(n * math.exp(-scale * top) for n, top in clean))) if clean else 1.0
    x = np.array([_features(evidence(max(1, row["n"]), [(0, 0, s) for s in row["scores"]], scale, rate)) for row in held]).reshape(-1, 3)
    weights = fit_logistic(x, np.array([row["label"] for row in held], float), 0.1)
    sample.unpersist()
    seen.unpersist()
    return model._replace(rate=rate, weights=tuple(map(float, weights)))


def _score(text: bytes, model: ToxicityModel) -> tuple[float, list[dict]]:
    words = split_words(text)
    segments = toxic_segments(words, model)
    signs = evidence(max(1, len(words)), segments, model.scale, model.rate)
    value = sum(a * b for a, b in zip(model.weights, (1.0, *_features(signs)), strict=True))
    passages = [
        {"begin": begin, "end": end, "text": b" ".join(words[begin:end]).decode("utf-8", "replace"), "evidence": sign}
        for (begin, end, _), sign in zip(segments, signs, strict=True) if sign > 0
    ]
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, value)))), passages


PASSAGES = ArrayType(StructType([
    StructField("begin", LongType()), StructField("end", LongType()), StructField("text", StringType()), StructField("evidence", DoubleType())]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1), toxic (score >= threshold), passages.

    ``passages`` are the segments, by word number, that clean text is unlikely to have.
    Null and empty texts get the score of a text without toxic words.
    """
    share = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_score(text.as_py() or b"", share.value) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([s >= threshold for s, _ in found], pa.bool_()),
                pa.array([p for _, p in found], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("text", pa.string()), ("evidence", pa.float64())]))),
            ], names=["doc_id", "score", "toxic", "passages"])

    schema = StructType([
        docs.schema["doc_id"], StructField("score", DoubleType()), StructField("toxic", BooleanType()), StructField("passages", PASSAGES)])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    share, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            yield batch.filter(pa.array([_score(text.as_py() or b"", share.value)[0] < threshold for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
