"""Phrases whose words stand together far more often than each on its own.

Only the longest windows of words are counted, padded where a piece of text ends;
ROLLUP then adds up the counts of ever shorter beginnings. So each word starts one
window, instead of one phrase of each length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.common import MOST_SENT, key_filter, sent_if_small, with_filter
from pollwise.session import written_once

#: Signs that no phrase crosses.
BREAKS = r"[.,;:!?\n-\r]"
LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one around it is this often there too, in hundredths.
MOST_COVERED = 80
SCALE = 2_000_000
#: Shares into which the candidates of a language are dealt before the best of all are ranked.
PARTS = 64


def word_windows(docs: DataFrame, longest: int) -> DataFrame:
    """Per word of a text its language and the words from it on: lang, w1 to w<longest>, null past the end of its piece."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(lower, BREAKS)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", "[ \t]+"), "").alias("words")).where(F.size("words") > 0)
    # As lead() would give them, but without bringing the words of a document together first.
    following = F.arrays_zip(*[F.slice("words", nth, F.size("words")).alias(f"w{nth}") for nth in range(1, longest + 1)])
    return words.select("lang", F.inline(following)).toDF("lang", *[f"w{nth}" for nth in range(1, longest + 1)])


def words_key(first: int, length: int) -> Column:
    return F.xxhash64("lang", *[f"w{nth}" for nth in range(first, first + length)])


def cut_windows(windows: DataFrame, often: list[DataFrame], longest: int) -> DataFrame:
    """End each window before it would hold a pair, triple, ... that is surely in none of the lists ``often``.

    The lists are filters of pairs, triples and so on. What is in one has its shorter parts in those
    before, so each word is looked up once, with as many words before it as there are lists for.
    """
    for last in range(2, longest + 1 if often else 2):
        length = min(last, len(often) + 1)
        found = with_filter(windows, often[length - 2], words_key(last - length + 1, length), "goes_on", MOST_SENT)
        goes_on = F.col("goes_on") & F.col(f"w{last - 1}").isNotNull()
        windows = found.select("lang", *[F.when(goes_on, F.col(name)).alias(name) if name == f"w{last}" else name for name in windows.columns[1:]])
    return windows


def frequent_windows(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Number of :func:`word_windows`, without the ends that can't belong to a phrase found ``least`` times.

    A phrase is no more frequent than the pairs and triples inside it. Those are counted by
    a hash, in which others can only add to a count, so no frequent one is missed. This
    leaves few different windows to count, and changes no count of a frequent phrase.
    Every machine gets a filter of the frequent ones, whose size has a limit; what
    it lets through by chance only makes a window longer.
    """
    often: list[DataFrame] = []
    for length in range(2, longest):
        windows = cut_windows(word_windows(docs, length), often, length).where(F.col(f"w{length}").isNotNull())
        keys = windows.groupBy(words_key(1, length).alias("key")).count().where(F.col("count") >= least)
        often.append(written_once(key_filter(keys, "key", MOST_SENT), "phrases"))
    windows = cut_windows(word_windows(docs, longest), often, longest)
    return windows.groupBy("lang", *[f"w{nth}" for nth in range(1, longest + 1)]).agg(F.count("*").alias("times"))


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs, if ``least`` times or more: lang, words (array), a.

    The phrase without words stands for a language's number of words; it is always there.
    """
    columns = [f"w{nth}" for nth in range(1, longest + 1)]
    sums = frequent_windows(docs, longest, least).rollup("lang", *columns).agg(F.sum("times").alias("a"), F.grouping_id().alias("left_out"))
    # The beginnings of n words are those rows that leave out the last (longest - n) columns.
    length = F.lit(longest) - F.length(F.regexp_replace(F.bin("left_out"), "0", ""))
    words = F.array_compact(F.array(*columns))
    counted = sums.where(F.col("left_out") < 2 ** longest).select("lang", words.alias("words"), "a", length.alias("length"))
    return counted.where((F.size("words") == F.col("length")) & ((F.col("a") >= least) | (F.col("length") == 0))).drop("length")


def phrase(words: str | Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, most: int = 2000, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words of each language.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those of its two
    parts where it is cut), n (words of the language) and score, the scaled share of
    a in l + r at the cut where that is least. Phrases that mostly occur inside a longer
    one are left out. ``docs`` has text and lang: a null text has no words, a null
    lang is ``und``, repeated rows count again, and other columns are ignored.
    """
    counts = written_once(phrase_counts(docs, longest, least).withColumn("phrase", phrase("words")), "phrases")
    candidates = counts.where(F.size("words") > 1)
    sizes = counts.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))
    known = sent_if_small(counts.where(F.size("words") > 0).select("lang", "phrase", "a"))

    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", phrase(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        phrase(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    # Decimals, since the product may pass 64 bits.
    score = F.expr(f"cast({SCALE} as decimal(10, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where(F.size("words") > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    inner = inner.select("lang", "longer", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    inner = inner.groupBy("lang", phrase(F.slice("words", F.col("at"), F.col("length"))).alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * MOST_COVERED)).select("lang", "phrase", "a", "cut.*")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
