"""The canvass: a ruling on every vote record before a result is certified.

Each registered voter counts once, with the first record. A flooding sender may
hold a large share of all records, so no step gathers the records of one voter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.operators.decode import RECORD_COLUMNS
from pollwise.operators.joins import bounded_broadcast, join_spread
from pollwise.operators.recount import on_roster, zero
from pollwise.session import written_once

COUNTED = "counted"


def canvass_votes(votes: DataFrame, registry: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per record: log_partition, log_offset, id, voted_to and ``ruling``.

    The ruling is the first that applies: ``no_voter`` (id NULL or empty),
    ``unregistered``, ``repeat`` (the id has an earlier record by arrival time,
    partition and offset), ``unknown_candidate``, else ``counted``. Ids compare
    exactly. ``votes`` has one row per record with its arrival time.
    """
    order = F.struct("msg_timestamp", "log_partition", "log_offset")
    has_voter = F.coalesce(F.col("id") != "", F.lit(False))
    registered = registry.select("id").where("id is not null").distinct().withColumn("registered", F.lit(True))
    voters = written_once(
        votes.where(has_voter).groupBy("id").agg(F.count(F.lit(1)).alias("records"), F.min(order).alias("first"))
        .join(registered, "id", "left"), "voters")
    candidates = bounded_broadcast(roster.select(F.col("candidate_id").alias("voted_to"), F.lit(True).alias("on_roster")).distinct())
    ruling = (
        F.when(~has_voter, "no_voter")
        .when(F.col("registered").isNull(), "unregistered")
        .when(order > F.col("first"), "repeat")
        .when(F.col("on_roster").isNull(), "unknown_candidate")
        .otherwise(COUNTED)
    )
    ruled = join_spread(votes.select(*RECORD_COLUMNS, "id", "voted_to"), voters, "id", "records").join(candidates, "voted_to", "left")
    return ruled.select("log_partition", "log_offset", "id", "voted_to", ruling.alias("ruling"))


def certified_result(rulings: DataFrame, roster: DataFrame) -> DataFrame:
    """Counted votes of every roster candidate, 0 if none."""
    counts = rulings.where(F.col("ruling") == COUNTED).groupBy("voted_to").agg(F.count(F.lit(1)).alias("n"))
    return on_roster(roster, counts, ["candidate_id", "candidate_name", "party"]).select(
        "candidate_id", "candidate_name", "party", F.coalesce("n", zero()).alias("total_votes"))


def double_voters(clusters: DataFrame, votes: DataFrame) -> DataFrame:
    """Ids that voted while another id of their registration cluster voted too.

    Returns id, cluster_id, ids_voted (the cluster's ids that voted), total_votes and
    first_msg_at of the id's own records. Votes are reduced to one row per id first,
    and written, since the count per cluster would read all of them again.
    """
    voted = votes.where(F.coalesce(F.col("id") != "", F.lit(False))).groupBy("id").agg(
        F.count(F.lit(1)).alias("total_votes"), F.min("msg_timestamp").alias("first_msg_at"))
    members = written_once(clusters.select("id", "cluster_id").join(voted, "id"), "double-voters")
    several = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("ids_voted")).where("ids_voted > 1")
    return members.join(several, "cluster_id").select("id", "cluster_id", "ids_voted", "total_votes", "first_msg_at")
