"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each one block of words. Golden-ratio points,
mapped through the cumulative target shares, say which source fills each slot,
so every stretch of the mix has nearly the target shares. The slots of a source
are ranked, and the n-th takes the n-th equal-sized block of that source's
documents in shuffled order, starting over when they run out.

Only ids and sizes move between machines, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.common import sum_before, with_row_keys, word_count
from pollwise.session import written_once

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 4096
#: Rows of one source, or slots, that are ordered within one task.
PART_ROWS = 50_000
#: A prime and its golden section: i * GOLDEN mod PRIME visits every residue once, evenly at any time.
PRIME, GOLDEN = 2_147_483_647, 1_327_217_885


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its size and target.

    Sources, by code point with null last, take the weights in turn. Together they
    get ``share`` times all words, each at most ``most_passes`` times its own; what
    exceeds this goes to the others by weight. With the sources in the order in which they
    reach their limit, the words left per unit of weight rise while limited sources are
    taken out and fall afterwards, so their highest value is the level of all others.
    """
    listed = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("reach", "nth")
    before, on = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    limit = F.lit(float(most_passes)) * F.col("source_size")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("nth", F.row_number().over(listed) - 1)
        .withColumn("weight", turn)
        .withColumn("reach", limit / F.col("weight"))
        .withColumn("level", (
            F.sum("source_size").over(everything) * min(share, most_passes)
            - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(on))
        .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
        .select("nth", "source", "source_size", "target")
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, nth (source), block, words.

    A source's last slot takes only the words that are missing to its target.
    Slots that the points leave a source short of are added at the end.
    """
    spark = targets.sparkSession
    size, goal = F.col("source_size"), F.round("target").cast("long")
    sources = (
        targets.where("source_size > 0").withColumn("goal", goal)
        .withColumn("blocks", F.ceil(size / block_words))
        .withColumn("passes", F.floor(F.col("goal") / size))
        .withColumn("rest", F.col("goal") - F.col("passes") * size)
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
        .where("slots > 0")
    )
    n_slots, n_sources = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    upto = Window.orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    ends = sources.withColumn("high", F.sum("slots").over(upto)).withColumn("low", F.col("high") - F.col("slots"))
    # A point looks only at the sources of its cell; there are as many cells as sources.
    cell = lambda at: F.floor(at * n_sources / max(n_slots, 1))
    ends = ends.select("nth", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell"))
    points = spark.range(n_slots).select(
        F.col("id").alias("slot"), (F.col("id") % PRIME * GOLDEN % PRIME / PRIME * n_slots).alias("point"))
    drawn = (
        points.withColumn("cell", cell(F.col("point"))).join(ends, "cell")
        .where("point >= low and point < high")
        .select("slot", "nth", F.floor(F.col("slot") / PART_ROWS).alias("part"), F.lit(1).alias("one"))
    )
    ranked = sum_before(drawn, "nth", "part", ["slot"], "one", "rank").select("nth", "slot", "rank")
    got = drawn.groupBy("nth").agg(F.count("*").alias("got"))
    short = (
        sources.join(got, "nth", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
        .select("nth", "got", F.explode(F.sequence("got", F.col("slots") - 1)).alias("rank"))
        .select("nth", (n_slots + F.col("nth") + (F.col("rank") - F.col("got")) * (n_sources + F.lit(1)) * 1_000).alias("slot"), "rank")
    )
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0)
    return (
        ranked.unionByName(short).join(sources, "nth").where("rank < slots")
        .select(
            "slot", "nth", (F.col("rank") % F.col("blocks")).alias("block"),
            F.when(last, F.col("rest") - (F.ceil(F.col("rest") / block_words) - 1) * block_words)
            .otherwise(F.lit(block_words)).cast("long").alias("words"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_passes: int = MOST_PASSES,
    block_words: int = BLOCK_WORDS,
    seed: int = 42,
    shuffle_by: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source), one row per document and slot.

    Returns doc_id, size, source, source_size, target, from_word (the document's
    place in its source), slot, begin and words: in this slot the mix takes that many
    of the document's words from word ``begin`` on. A document that the mix leaves
    out has one row with a null slot and 0 words; so have null and blank texts.
    Repeated rows are documents of their own. The same rows give the same mix, in which
    documents are shuffled by a hash of ``shuffle_by``, doc_id or fields of it.
    """
    sizes = written_once(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    targets = written_once(source_targets(sizes, weights, share, most_passes), "mix-targets")
    parts = max(1, sizes.count() // PART_ROWS)
    placed = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .select("doc_id", "size", "nth", targets["source"], "source_size", "target")
        .withColumn("shuffled", F.xxhash64(F.lit(seed), *shuffle_by))
        .withColumn("part", F.pmod("shuffled", F.lit(parts)))
    )
    placed = sum_before(placed, "nth", "part", ["shuffled", "doc_id", "size"], "size", "from_word")
    until = F.col("from_word") + F.greatest("size", F.lit(1)) - 1
    pieces = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("from_word") / block_words), F.floor(until / block_words)))).alias("p")
    slots = schedule(targets, block_words).alias("s")
    start = F.greatest("from_word", F.col("p.block") * block_words)
    end = F.least(F.col("from_word") + F.col("size"), F.col("p.block") * block_words + F.coalesce("words", F.lit(0)))
    return (
        pieces.join(slots, ["nth", "block"], "left")
        .select("doc_id", "size", "source", "source_size", "target", "from_word",
                F.when(end > start, F.col("slot")).alias("slot"), (start - F.col("from_word")).alias("begin"),
                F.greatest(end - start, F.lit(0)).alias("words"))
    )


def words_taken(mix: DataFrame) -> DataFrame:
    """Per document of a mix, how many of its words the mix takes, repeats counted."""
    return (
        mix.groupBy("doc_id", "source", "size", "source_size", "target", "from_word")
        .agg(F.sum("words").alias("taken")).drop("from_word")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their columns, each as often as the mix reaches its first word.

    Documents are never cut, so a source may miss its target by one document.
    Texts without words do not weigh in the mix and stay once. Rows are documents of
    their own, also without a doc_id or with one that others have.
    """
    rows = with_row_keys(docs)
    mix = mix_sources(rows.select(F.col("_row").alias("doc_id"), "text", "source"), shuffle_by=("doc_id.doc_id", "doc_id.same"), **options)
    reached = F.count(F.when(F.col("begin") == 0, F.col("slot")))
    times = mix.groupBy(F.col("doc_id.nth").alias("_nth")).agg(F.when(F.max("size") == 0, 1).otherwise(reached).alias("_times"))
    return (
        rows.withColumn("_nth", F.col("_row.nth")).join(times, "_nth").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_times"))))
        .where("_copy > 0").select(*docs.columns)
    )
