"""Repair of published totals after a faulty tally run.

Readers of a changelog replace totals and never add them, so a wrong total is
put right by publishing the right one after it, even if that is lower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.operators.changelog import PER_CANDIDATE, TALLY_KEYS
from pollwise.operators.joins import bounded_broadcast

KEYS = ["topic", "candidate_id", "gender"]


def total_corrections(latest: DataFrame, recount: DataFrame) -> DataFrame:
    """Every key whose latest published total is missing or not the recounted one.

    Both inputs have topic, candidate_id, gender and total_votes, NULL a value like
    any other. ``published_total`` is NULL where nothing was published; the right
    ``total_votes`` is 0 where no record has the key.
    """
    none = F.lit(None).cast("bigint")
    sides = latest.select(*KEYS, F.col("total_votes").alias("published"), none.alias("counted")).unionByName(
        recount.select(*KEYS, none.alias("published"), F.col("total_votes").alias("counted")))
    both = sides.groupBy(*KEYS).agg(F.max("published").alias("published_total"),
                                    F.coalesce(F.max("counted"), F.lit(0)).cast("bigint").alias("total_votes"))
    return both.where(~F.col("published_total").eqNullSafe(F.col("total_votes")))


def correction_messages(corrections: DataFrame, feed: DataFrame, roster: DataFrame) -> DataFrame:
    """The corrections as messages of their topics, with offsets after the last one of ``feed``.

    They have the members of the tallies' own messages, NULL ones left out; names,
    parties and photos come from the roster. There is at most one for each key
    of a tally, so numbering a topic's corrections in one window is cheap.
    """
    details = [name for name in TALLY_KEYS[PER_CANDIDATE] if name != "candidate_id"]
    known = bounded_broadcast(roster.select("candidate_id", *details))
    ends = feed.groupBy("topic").agg(F.max("log_offset").alias("last"))
    named = corrections.join(known, "candidate_id", "left").join(ends, "topic", "left")
    per_candidate = F.col("topic") == PER_CANDIDATE
    members = ["candidate_id", *[F.when(per_candidate, F.col(name)).alias(name) for name in details], "gender", "total_votes"]
    nth = F.row_number().over(Window.partitionBy("topic").orderBy("candidate_id", "gender"))
    return named.select(
        "topic",
        F.lit(0).alias("log_partition"),
        (F.coalesce("last", F.lit(-1)) + nth).cast("bigint").alias("log_offset"),
        F.current_timestamp().alias("msg_timestamp"),
        F.to_json(F.struct(*members)).cast("binary").alias("value"),
    )
