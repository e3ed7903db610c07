"""A hidden Markov model of text: trained by Baum-Welch, scored by the forward recursion.

Frequent words are symbols of their own; all others share symbols by their ending,
which tells much of their language and form. The model gives the chance of a text's
symbols, and counts over the whole corpus give the chance of each word within its
symbol; the product is the exact likelihood of the words.

Each round of Baum-Welch sums expected counts over partitions of the whole corpus,
whose words are turned into symbols once, before the first round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.session import written_once

STATES = 8
#: Words that every machine knows with their counts, and those of them that are symbols.
KNOWN_WORDS, SYMBOL_WORDS = 150_000, 20_000
ENDINGS = 2_048
#: Rounds of Baum-Welch, each over all training texts.
ROUNDS = 6
#: Words that are handled at once, and the longest stretch in training.
AT_ONCE, STRETCH = 400_000, 2_048
#: The token that ends each text; no word is empty.
END = b""


class Vocabulary(NamedTuple):
    """Frequent words by number, with the symbol and count of each."""

    number: dict[bytes, int]
    symbol: np.ndarray
    count: np.ndarray


class HiddenMarkov(NamedTuple):
    start: np.ndarray  # by state
    step: np.ndarray  # from state, to state
    emit: np.ndarray  # symbol, state


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def ending(word: bytes) -> int:
    """The symbol of a word that is none by itself."""
    return SYMBOL_WORDS + zlib.crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """word and n of all tokens of ``docs`` (text), added up in each partition first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py() or b""))
                if len(seen) > 1_000_000:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The most frequent words: all down to the lowest frequency class that KNOWN_WORDS still holds whole."""
    grade = F.floor(F.log2("n") * 32)
    least, total = None, 0
    for row in sorted(counts.groupBy(grade.alias("grade")).count().collect(), reverse=True):
        total += row["count"]
        if total > KNOWN_WORDS:
            break
        least = row["grade"]
    rows = counts.where(grade >= least).collect() if least is not None else []
    rows.sort(key=lambda row: (-row["n"], row["word"]))
    words = [bytes(row["word"]) for row in rows]
    symbol = np.array([at if at < SYMBOL_WORDS else ending(word) for at, word in enumerate(words)], np.int64)
    return Vocabulary({word: at for at, word in enumerate(words)}, symbol, np.array([row["n"] for row in rows], np.int64))


def symbols(words: list[bytes], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each word, and its number among the frequent words or -1."""
    number = np.fromiter((known.number.get(word, -1) for word in words), np.int64, len(words))
    found = known.symbol[number] if len(known.symbol) else np.zeros(len(words), np.int64)
    rare = np.flatnonzero(number < 0)
    found[rare] = [ending(words[at]) for at in rare]
    return found, number


class Side:
    """Sequences side by side: position 0 of all, then position 1 of those that have one, and so on."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences], np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.open = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
        self.at = np.concatenate([[0], np.cumsum(self.open)])
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.symbols = np.empty(len(row), np.int64)
        self.symbols[self.at[place] + row] = np.concatenate([sequences[i] for i in self.order])

    def forward(self, model: HiddenMarkov, keep: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Log10 chance of each sequence; or, if kept, the scaled forward values and the scaled chance of each symbol by state."""
        logs, ones = np.zeros(len(self.order)), np.ones(len(model.start))
        kept = np.empty((len(self.symbols), len(model.start))) if keep else None
        chance = model.emit[self.symbols] if keep else None
        now = np.tile(model.start, (len(self.order), 1))
        for t, n in enumerate(self.open):
            here = slice(self.at[t], self.at[t + 1])
            now = (now[:n] @ model.step if t else now) * (chance[here] if keep else model.emit[self.symbols[here]])
            scale = now @ ones
            now /= scale[:, None]
            if keep:
                kept[here] = now
                chance[here] /= scale[:, None]
            else:
                logs[:n] += np.log10(scale)
        found = np.empty(len(logs))
        found[self.order] = logs
        return found, kept, chance

    def expected(self, model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, of steps, and of states at each position."""
        _, ahead, chance = self.forward(model, True)
        steps, back = np.zeros_like(model.step), np.ones((self.open[-1], len(model.start)))
        for t in range(len(self.open) - 2, -1, -1):
            here, after = slice(self.at[t], self.at[t + 1]), slice(self.at[t + 1], self.at[t + 2])
            coming = chance[after] * back
            steps += ahead[here][: self.open[t + 1]].T @ coming
            ahead[after] *= back
            back = np.ones((self.open[t], len(model.start)))
            back[: self.open[t + 1]] = coming @ model.step.T
        ahead[: self.open[0]] *= back
        return ahead[: self.open[0]].sum(axis=0), steps * model.step, ahead


def groups(sequences: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Lists of sequences of about AT_ONCE words together."""
    held, n = [], 0
    for sequence in sequences:
        held.append(sequence)
        n += len(sequence)
        if n >= AT_ONCE:
            yield held
            held, n = [], 0
    if held:
        yield held


def first_guess(weight: np.ndarray, states: int, seed: int = 42) -> HiddenMarkov:
    """States that stay long and differ at random around the corpus frequencies."""
    emit = weight[:, None] * np.random.default_rng(seed).lognormal(0, 0.5, (len(weight), states))
    step = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return HiddenMarkov(np.full(states, 1 / states), step, emit / emit.sum(axis=0))


def as_symbols(docs: DataFrame, known) -> DataFrame:
    """symbols of each text of ``docs`` (text), as the bytes of 32-bit numbers."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [symbols(tokens(text.as_py() or b""), known.value)[0].astype("<i4").tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["symbols"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(turn, "symbols binary")


def improved(texts: DataFrame, model: HiddenMarkov, weight: np.ndarray) -> HiddenMarkov:
    """One round of Baum-Welch over ``texts`` (symbols)."""
    states = len(model.start)
    share = texts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, steps, emit = np.zeros(states), np.zeros((states, states)), np.zeros((SYMBOL_WORDS + ENDINGS, states))

        def stretches() -> Iterator[np.ndarray]:
            for batch in batches:
                for text in batch.column(0):
                    found = np.frombuffer(text.as_py(), "<i4")
                    yield from (found[at : at + STRETCH] for at in range(0, len(found), STRETCH))

        for group in groups(stretches()):
            side = Side(group)
            first, moved, at = side.expected(share.value)
            start += first
            steps += moved
            for state in range(states):
                emit[:, state] += np.bincount(side.symbols, at[:, state], len(emit))
        used = np.flatnonzero(emit.sum(axis=1))
        # Steps and first states go along under numbers below 0.
        name = np.concatenate([used, -1 - np.arange(states + 1)])
        counts = np.concatenate([emit[used], steps, start[None]])
        yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(counts.tolist(), pa.list_(pa.float64()))], names=["name", "counts"])

    rows = (
        texts.mapInArrow(expect, "name long, counts array<double>")
        .groupBy("name").agg(F.array(*(F.sum(F.col("counts")[state]) for state in range(states))).alias("counts")).collect()
    )
    emit, steps, start = weight[:, None] * np.full(states, 100.0), np.ones((states, states)), np.ones(states)
    for row in rows:
        if row["name"] >= 0:
            emit[row["name"]] += row["counts"]
        elif row["name"] >= -states:
            steps[-1 - row["name"]] += row["counts"]
        else:
            start += row["counts"]
    share.unpersist()
    return HiddenMarkov(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score_texts(docs: DataFrame, learn: Column, states: int = STATES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by models learnt from the rows where ``learn`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (log10 chance by word
    frequencies with one added to each count) and score (that by the hidden Markov
    model). ``learn`` may use doc_id only. Null and empty texts are an end alone.
    Words never seen share what is left to one unseen word of their kind.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    training = docs.where(learn)
    counts = written_once(count_words(training), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = frequent_words(counts)
    known = spark.sparkContext.broadcast(words)

    # Words and tokens under each shared symbol, for the chance of a word within it.
    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.number
        total = np.zeros((ENDINGS, 2), np.int64)
        for batch in batches:
            for word, count in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if number.get(word, SYMBOL_WORDS) >= SYMBOL_WORDS:
                    total[ending(word) - SYMBOL_WORDS] += (count, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENDINGS)), pa.array(total[:, 0]), pa.array(total[:, 1])], names=["ending", "n", "v"])

    shared = np.zeros((SYMBOL_WORDS + ENDINGS, 2))
    for row in counts.mapInArrow(endings, "ending long, n long, v long").groupBy("ending").agg(F.sum("n"), F.sum("v")).collect():
        shared[SYMBOL_WORDS + row[0]] = row[1:]
    weight = np.where(np.arange(len(shared)) < SYMBOL_WORDS, 0.0, shared[:, 0] + 1)
    own = min(SYMBOL_WORDS, len(words.count))
    weight[:own] = words.count[:own]
    weight /= weight.sum()

    model = first_guess(weight, states)
    texts = written_once(as_symbols(training, known), "text-symbols")
    for _ in range(ROUNDS):
        model = improved(texts, model, weight)
    trained = spark.sparkContext.broadcast((model, np.where(np.arange(len(shared)) < SYMBOL_WORDS, 0.0, np.log10(shared.sum(axis=1) + 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (markov, within), counted = trained.value, known.value
        log_count = np.log10(counted.count + 1.0)
        for batch in batches:
            ids, rows, texts = batch.column(0), [], []

            def scored(begin: int, rows: list[tuple], texts: list[np.ndarray]) -> pa.RecordBatch:
                logs, _, _ = Side(texts).forward(markov, False)
                n_tokens, n_known, base, inner, rare = zip(*rows, strict=True)
                return pa.RecordBatch.from_arrays([
                    ids.slice(begin, len(rows)), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                    pa.array(logs + np.array(inner)), pa.array(rare, pa.list_(pa.binary()))], names=["doc_id", "n_tokens", "n_known", "base", "markov", "rare"])

            begin, held = 0, 0
            for text in batch.column(1):
                split = tokens(text.as_py() or b"")
                found, number = symbols(split, counted)
                seen = number[number >= 0]
                shared_words = seen[seen >= SYMBOL_WORDS]
                rows.append((
                    len(split), len(seen), log_count[seen].sum(), log_count[shared_words].sum() - within[found].sum(),
                    [split[at] for at in np.flatnonzero(number < 0)]))
                texts.append(found)
                held += len(split)
                if held >= AT_ONCE:
                    yield scored(begin, rows, texts)
                    begin, held, rows, texts = begin + len(rows), 0, [], []
            if rows:
                yield scored(begin, rows, texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = written_once(
        docs.select("doc_id", F.col("text").cast("binary"))
        .mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base double, markov double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # The counts of rare words are too many to send everywhere: each distinct word of a text looks up its own.
    rare = (
        found.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("markov") + rare_log).alias("score"))
