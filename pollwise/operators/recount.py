"""Recounts from the raw votes: official result, shares, margins, splits,
time curves. Each starts by aggregating the decoded votes per chosen
candidate id (map-side combined, so a candidate with most of the votes costs
one partial row per task) and only then meets the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.text import age_band
from pollwise.functions.times import utc_floor
from pollwise.operators.joins import bounded_broadcast
from pollwise.operators.tallies import ORDINAL

def zero() -> Column:
    return F.lit(0).cast("bigint")


def per_choice(votes: DataFrame, **extra: Column) -> DataFrame:
    """Per chosen candidate: ``n`` records and any extra aggregates. Votes
    tagged with roster ordinals are grouped by ordinal, others by the
    ``voted_to`` text."""
    key = ORDINAL if ORDINAL in votes.columns else "voted_to"
    return votes.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[c.alias(k) for k, c in extra.items()])


def on_roster(roster: DataFrame, choices: DataFrame, columns: list[str]) -> DataFrame:
    """Roster rows joined to per-choice aggregates (exact id match, or the
    roster ordinal when the aggregates are keyed by it). The aggregate side
    comes out of a shuffle, so adaptive execution measures it and broadcasts
    it only when it is actually small."""
    if ORDINAL in choices.columns:
        return roster.select(ORDINAL, *columns).join(choices, ORDINAL, "left").drop(ORDINAL)
    return roster.select(*columns).join(choices, F.col("candidate_id") == F.col("voted_to"), "left").drop("voted_to")


def roster_totals(roster: DataFrame, votes: DataFrame, roster_columns: list[str]) -> DataFrame:
    """Per roster candidate: ``total_votes`` (0 if none) and ``latest_vote``,
    the latest vote time among its records. ``votes`` are decoded records,
    or records tagged with the ordinals of ``roster`` (see
    :func:`pollwise.operators.tallies.tag_candidates`)."""
    return choice_totals(roster, per_choice(votes, latest_vote=F.max("vote_timestamp")), roster_columns)


def choice_totals(roster: DataFrame, choices: DataFrame, roster_columns: list[str]) -> DataFrame:
    """:func:`roster_totals` from the aggregates of :func:`per_choice`."""
    joined = on_roster(roster, choices, roster_columns)
    return joined.withColumn("total_votes", F.coalesce(F.col("n"), zero())).drop("n")


def _leader_order() -> list[Column]:
    # Most votes; then the candidate whose latest vote came earliest (no time
    # sorts last); then the smaller id.
    return [F.desc("total_votes"), F.asc_nulls_last("latest_vote"), F.asc("candidate_id")]


def recount(roster: DataFrame, choices: DataFrame) -> DataFrame:
    """The official result: every roster candidate with its total and whether
    it is the winner. No winner when no vote matched the roster. ``choices`` has
    the records and the latest vote of each choice (see :func:`per_choice`)."""
    totals = choice_totals(roster, choices, ["candidate_id", "candidate_name", "party", "roster_pos"])
    # The roster is a bounded dimension, so ranking its rows in one window is
    # cheap; the votes were already reduced to one row per candidate.
    rank = F.row_number().over(Window.orderBy(*_leader_order()))
    return totals.select(
        "candidate_id", "candidate_name", "party", "roster_pos", "total_votes",
        ((rank == 1) & (F.col("total_votes") > 0)).alias("is_leader"),
    )


def vote_share(roster: DataFrame, votes: DataFrame) -> DataFrame:
    totals = roster_totals(roster, votes, ["candidate_id"])
    everyone = F.sum("total_votes").over(Window.partitionBy())
    return totals.select(
        "candidate_id", "total_votes",
        F.try_divide(F.col("total_votes") * F.lit(100.0), everyone).alias("percent"),
    )


def leader_margin(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Winner and runner-up with the margin; no row if nothing matched."""
    totals = roster_totals(roster, votes, ["candidate_id"])
    ranked = totals.withColumn("_rank", F.row_number().over(Window.orderBy(*_leader_order())))
    first = ranked.where((F.col("_rank") == 1) & (F.col("total_votes") > 0)).select(
        F.lit(1).alias("_k"), F.col("candidate_id").alias("leader_id"), F.col("total_votes").alias("leader_votes"))
    second = ranked.where(F.col("_rank") == 2).select(
        F.lit(1).alias("_k"), F.col("candidate_id").alias("runner_up_id"), F.col("total_votes").alias("runner_up_votes"))
    return first.join(second, "_k", "left").select(
        "leader_id", "leader_votes", "runner_up_id", "runner_up_votes",
        (F.col("leader_votes") - F.col("runner_up_votes")).alias("margin_votes"),
    )


def gender_split_recount(roster: DataFrame, votes: DataFrame, genders: tuple[str, ...] = ("male", "female")) -> DataFrame:
    choices = per_choice(votes, **{
        f"{g}_votes": F.count(F.when(F.col("gender") == F.lit(g), True)) for g in genders
    })
    joined = on_roster(roster, choices, ["candidate_id", "candidate_name"])
    return joined.select("candidate_id", "candidate_name",
                         *[F.coalesce(F.col(f"{g}_votes"), zero()).alias(f"{g}_votes") for g in genders])


def unmatched_votes(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Per ``voted_to`` text matching no roster id (NULL one group): records."""
    ids = bounded_broadcast(roster.select("candidate_id"))
    unmatched = votes.join(ids, votes["voted_to"] == ids["candidate_id"], "left_anti")
    return unmatched.groupBy("voted_to").agg(F.count(F.lit(1)).alias("total_votes"))


def votes_by_candidate_age_bucket(roster: DataFrame, votes: DataFrame) -> DataFrame:
    ids = bounded_broadcast(roster.select("candidate_id"))
    matched = votes.join(ids, votes["voted_to"] == ids["candidate_id"], "inner")
    return matched.groupBy("candidate_id", age_band(F.col("age")).alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("total_votes"))


def votes_per_minute(votes: DataFrame) -> DataFrame:
    timed = votes.where(F.col("vote_timestamp").isNotNull())
    return timed.groupBy(utc_floor(F.col("vote_timestamp"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("total_votes"))


def cumulative_votes_by_hour(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Running count per roster candidate at the end of every hour from the
    first counted hour to the last; no rows when nothing is counted."""
    ids = bounded_broadcast(roster.select("candidate_id"))
    counted = votes.where(F.col("vote_timestamp").isNotNull()).join(
        ids, votes["voted_to"] == ids["candidate_id"], "inner")
    hourly = counted.groupBy("candidate_id", utc_floor(F.col("vote_timestamp"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    # Roster rows learn the first and last counted hour from a window over
    # the hourly counts (one row per candidate and hour, a small table), and
    # each roster row then generates its own hours.
    everything = Window.partitionBy()
    rows = hourly.select("candidate_id", "hour").unionByName(
        roster.select("candidate_id", F.lit(None).cast("timestamp").alias("hour")))
    spans = rows.select(
        "candidate_id", "hour",
        F.min("hour").over(everything).alias("first_hour"),
        F.max("hour").over(everything).alias("last_hour"),
    ).where(F.col("hour").isNull())
    grid = spans.select(
        "candidate_id",
        F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    running = Window.partitionBy("candidate_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(hourly, ["candidate_id", "hour"], "left").select(
        "candidate_id", "hour", F.sum(F.coalesce(F.col("n"), zero())).over(running).cast("bigint").alias("cumulative_votes")
    )


def candidate_momentum(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Per roster candidate and UTC hour of casting: its records, all matched
    records of that hour, and its share of them. Shows swings that the
    cumulative race chart smooths over. Only (candidate, hour) pairs with a
    record appear."""
    ids = bounded_broadcast(roster.select("candidate_id"))
    counted = votes.where(F.col("vote_timestamp").isNotNull()).join(
        ids, votes["voted_to"] == ids["candidate_id"], "inner")
    hourly = counted.groupBy("candidate_id", utc_floor(F.col("vote_timestamp"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("votes"))
    # One row per candidate and hour: a small table, summed per hour.
    per_hour = F.sum("votes").over(Window.partitionBy("hour"))
    return hourly.select("candidate_id", "hour", "votes", per_hour.alias("hour_votes")).withColumn(
        "share", F.col("votes") / F.col("hour_votes"))
