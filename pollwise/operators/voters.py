"""Voter behaviour and audit views over the decoded votes.

A single voter id can send a large share of all records (a flooding sender),
so every per-voter view aggregates with map-side combining before its
shuffle; no view gathers one voter's records into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.hashing import seeded_hash
from pollwise.operators.joins import bounded_broadcast
from pollwise.operators.recount import on_roster, zero

LATE_AFTER_SECONDS = 60
# Quantiles reported for the delay between casting and arrival.
LAG_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _known_id(votes: DataFrame) -> DataFrame:
    return votes.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))


def repeat_voters(votes: DataFrame) -> DataFrame:
    per_id = _known_id(votes).groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("voted_to").alias("distinct_candidates"),
        F.min("msg_timestamp").alias("first_msg_at"),
        F.max("msg_timestamp").alias("last_msg_at"),
    )
    return per_id.where(F.col("records") >= 2)


def unregistered_votes(votes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per voter id absent from the registry: records and first arrival.
    Votes are reduced to one row per id before meeting the registry."""
    per_id = votes.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("total_votes"), F.min("msg_timestamp").alias("first_msg_at"))
    registered = registry.select("id").where(F.col("id").isNotNull())
    return per_id.join(registered, "id", "left_anti")


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Per non-NULL payload carried by two or more records: the copies and
    the first (partition, offset) carrying it. ``records`` has one row per
    record with its raw ``value``."""
    per_value = records.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("log_partition", "log_offset")).alias("_first"),
    )
    return per_value.where(F.col("copies") >= 2).select(
        F.col("_first.log_partition").alias("first_partition"),
        F.col("_first.log_offset").alias("first_offset"),
        "copies",
    )


def lag_seconds(votes: DataFrame) -> DataFrame:
    """Arrival minus casting time, in seconds (may be negative)."""
    micros = F.unix_micros(F.col("msg_timestamp")) - F.unix_micros(F.col("vote_timestamp"))
    return votes.withColumn("_lag_micros", micros)


def late_votes(votes: DataFrame, delay_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    lagged = lag_seconds(votes.where(F.col("vote_timestamp").isNotNull()))
    late = lagged.where(F.col("_lag_micros") > F.lit(delay_seconds * 1_000_000))
    return late.select(
        "log_partition", "log_offset", "id", "vote_timestamp", "msg_timestamp",
        F.floor(F.col("_lag_micros") / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def top_voters(votes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most records (ties by id): a top-k keeps ``k``
    rows per task, never a full sort."""
    per_id = _known_id(votes).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    top = per_id.orderBy(F.desc("records"), F.asc("id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("records"), F.asc("id"))).alias("rank"), "id", "records"
    )


def audit_sample(votes: DataFrame, one_in: int = 100, seed: int = 22) -> DataFrame:
    """A reproducible sample of one record in ``one_in``, keyed on the record
    id text ``partition:offset``; it does not depend on partitioning or
    order, so a rerun picks the same records."""
    key = F.concat_ws(":", F.col("log_partition").cast("string"), F.col("log_offset").cast("string"))
    return votes.where(F.pmod(seeded_hash(key, seed), F.lit(one_in)) == 0)


def first_vote_per_voter(votes: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Each voter id's first record by (arrival time, partition, offset);
    NULL and empty ids dropped unless ``keep_unknown``."""
    order = F.struct("msg_timestamp", "log_partition", "log_offset")
    first = F.min_by(F.struct("log_partition", "log_offset", "msg_timestamp", "voted_to", "vote_timestamp"), order)
    source = votes if keep_unknown else _known_id(votes)
    return source.groupBy("id").agg(first.alias("_f")).select(
        "id", "_f.log_partition", "_f.log_offset", "_f.msg_timestamp", "_f.voted_to", "_f.vote_timestamp"
    )


def first_vote_changes(votes: DataFrame) -> DataFrame:
    """:func:`first_vote_per_voter` for a stream in update mode: of the ids a
    micro-batch touches, only those whose first record came with it.

    ``votes`` also has ``seen_at``, one time for all records of a micro-batch.
    A later record, or a copy of the first one, raises the latest ``seen_at``
    of its id above that of the first record, so the id is not emitted again.
    """
    order = F.struct("msg_timestamp", "log_partition", "log_offset", "seen_at")
    first = F.min_by(F.struct("log_partition", "log_offset", "msg_timestamp", "voted_to", "vote_timestamp", "seen_at"), order)
    changes = votes.groupBy("id").agg(first.alias("_f"), F.max("seen_at").alias("_touched"))
    return changes.where(F.col("_f.seen_at") == F.col("_touched")).select(
        "id", "_f.log_partition", "_f.log_offset", "_f.msg_timestamp", "_f.voted_to", "_f.vote_timestamp"
    )


def one_vote_per_voter(roster: DataFrame, first_votes: DataFrame) -> DataFrame:
    choices = first_votes.groupBy("voted_to").agg(F.count(F.lit(1)).alias("n"))
    joined = on_roster(roster, choices, ["candidate_id"])
    return joined.select("candidate_id", F.coalesce(F.col("n"), zero()).alias("total_votes"))


def approx_distinct_voters(roster: DataFrame, votes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct voter ids per roster candidate.
    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count; small
    counts are exact (sparse representation)."""
    ids = bounded_broadcast(roster.select("candidate_id"))
    matched = _known_id(votes).join(ids, votes["voted_to"] == ids["candidate_id"], "inner")
    per = matched.groupBy("voted_to").agg(F.approx_count_distinct("id", rsd).alias("n"))
    joined = on_roster(roster, per, ["candidate_id"])
    return joined.select("candidate_id", F.coalesce(F.col("n"), zero()).cast("double").alias("approx_voters"))


def approx_lag_quantiles(votes: DataFrame, quantiles: list[float] | None = None, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of arrival lag in seconds. The sketch's rank
    error is at most n / ``accuracy``."""
    qs = quantiles or LAG_QUANTILES
    lagged = lag_seconds(votes.where(F.col("vote_timestamp").isNotNull()))
    seconds = F.col("_lag_micros") / F.lit(1_000_000.0)
    est = lagged.agg(F.percentile_approx(seconds, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("lag_seconds"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").alias("quantile"), F.col("_p.lag_seconds").cast("double").alias("lag_seconds"))
