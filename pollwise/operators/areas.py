"""Results by place that give nobody's ballot away.

A place is published only if enough different people voted there, and not all for
one candidate. The votes of smaller places are counted together, by state and at
last over all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.operators.joins import bounded_broadcast
from pollwise.session import written_once

LEAST_VOTERS, LEAST_CANDIDATES = 10, 2


def _given(name: str) -> Column:
    return F.coalesce(F.col(name) != "", F.lit(False))


def _safe_areas(votes: DataFrame, keys: list[str]) -> DataFrame:
    """The groups of ``votes`` by ``keys`` that may be published."""
    voters = F.count_distinct(F.when(_given("id"), F.col("id")))
    counts = votes.groupBy(*keys).agg(voters.alias("voters"), F.count_distinct("candidate_id").alias("candidates"))
    return counts.where((F.col("voters") >= LEAST_VOTERS) & (F.col("candidates") >= LEAST_CANDIDATES)).select(*keys)


def area_results(votes: DataFrame, roster: DataFrame) -> DataFrame:
    """Votes of every roster candidate in every area: state, city, candidate_id, total_votes.

    ``votes`` has one decoded row per record; those for no roster candidate don't
    count. An area is a city; or what is left of a state, with city NULL; or what is
    left of all, with both NULL. What is not safe even then stays unpublished. Votes are
    reduced to one row per voter, place and choice first, so one who votes very
    often weighs no more than others.
    """
    ids = bounded_broadcast(roster.select("candidate_id"))
    choices = written_once(
        votes.join(ids, F.col("voted_to") == F.col("candidate_id")).groupBy("state", "city", "candidate_id", "id").agg(F.count(F.lit(1)).alias("n")),
        "choices")
    rest, areas = choices, []
    for keys in (["state", "city"], ["state"], []):
        named = reduce(lambda all_given, name: all_given & _given(name), keys, F.lit(True))
        safe = _safe_areas(rest.where(named), keys).withColumn("safe", F.lit(True))
        # Without keys there is at most one row, which holds for all that is left.
        marked = rest.join(safe, keys, "left") if keys else rest.join(F.broadcast(safe), F.lit(True), "left")
        area = [F.col(name) if name in keys else F.lit(None).cast("string").alias(name) for name in ("state", "city")]
        areas.append(marked.where("safe").select(*area, "candidate_id", "n"))
        rest = marked.where("safe is null").drop("safe")
    totals = reduce(DataFrame.unionByName, areas).groupBy("state", "city", "candidate_id").agg(F.sum("n").alias("n"))
    # The result itself has a row for every area and candidate.
    every = totals.select("state", "city").distinct().crossJoin(ids)
    same = reduce(Column.__and__, [every[name].eqNullSafe(totals[name]) for name in ("state", "city", "candidate_id")])
    return every.join(totals, same, "left").select(
        every["state"], every["city"], every["candidate_id"], F.coalesce("n", F.lit(0)).cast("bigint").alias("total_votes"))
