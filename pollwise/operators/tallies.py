"""Vote enrichment and tallies. The same functions serve batch jobs and
streaming jobs: they only declare the plan.

Counts are of vote records. Late votes count, repeat votes count, and a vote
for an unknown candidate (or a malformed record) lands in one unmatched group
whose candidate columns are NULL, so the totals always add up to the number of
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.operators.joins import bounded_broadcast

CANDIDATE_COLUMNS = ["candidate_id", "candidate_name", "party", "photo_url"]
TOTAL = "total_votes"


def enrich_votes(votes: DataFrame, roster: DataFrame, broadcast: bool = True) -> DataFrame:
    """Left join votes to the roster on ``voted_to = candidate_id`` (exact).

    Unmatched votes keep NULL candidate columns. The roster side is broadcast
    when its size is proven small, so skew in ``voted_to`` (one candidate may
    get most votes) causes no shuffle hot spot.
    """
    side = roster.select(*CANDIDATE_COLUMNS)
    if broadcast:
        side = bounded_broadcast(side)
    return votes.join(side, votes["voted_to"] == side["candidate_id"], "left")


def count_by(df: DataFrame, keys: list[str], name: str = TOTAL) -> DataFrame:
    """Rows per distinct key; NULL is a key of its own. Spark combines counts
    map-side before the shuffle, so a hot key costs one partial row per task."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def votes_per_candidate(enriched: DataFrame) -> DataFrame:
    """Records per candidate, with name, party and photo; unmatched pooled."""
    return count_by(enriched, CANDIDATE_COLUMNS)


def votes_per_candidate_by_gender(enriched: DataFrame) -> DataFrame:
    """Records per matched candidate and the voter's gender text, exactly."""
    return count_by(enriched, ["candidate_id", "gender"])


def votes_by_gender(votes: DataFrame) -> DataFrame:
    """Records per gender text over all votes; needs no roster."""
    return count_by(votes, ["gender"])


def tallies_by_topic(enriched: DataFrame, topic_keys: dict[str, list[str]]) -> DataFrame:
    """Several tallies in one aggregation: each record is counted under its key of
    every topic. ``topic_keys`` names the group keys of each topic; the result
    has topic, all keys (NULL where a topic has none) and the total."""
    keys = list(dict.fromkeys(key for names in topic_keys.values() for key in names))
    counts = enriched.groupingSets(list(topic_keys.values()), *keys).agg(
        F.grouping_id().alias("_left_out"), F.count(F.lit(1)).alias(TOTAL))
    # The grouping id has a bit for each key that a grouping set leaves out, the last key lowest.
    bits = {topic: sum(1 << at for at, key in enumerate(reversed(keys)) if key not in names) for topic, names in topic_keys.items()}
    topic = F.coalesce(*[F.when(F.col("_left_out") == left_out, F.lit(name)) for name, left_out in bits.items()])
    return counts.select(topic.alias("topic"), *keys, TOTAL)


def votes_by_state(votes: DataFrame) -> DataFrame:
    return count_by(votes, ["state"])


def votes_by_city(votes: DataFrame) -> DataFrame:
    """City names repeat across states, so the state is part of the key."""
    return count_by(votes, ["state", "city"])


def votes_by_location(votes: DataFrame) -> DataFrame:
    return count_by(votes, ["country", "state", "city"])


# --- Batch tallies with narrow shuffles ---------------------------------------
#
# Counting records exactly needs one shuffle on the record id to drop copies.
# Replacing the chosen candidate's id text by the candidate's small integer
# ordinal before that shuffle (a map-side lookup in the broadcast roster)
# keeps the shuffled rows at a few bytes each; the roster columns are joined
# back only to the final counts.

ORDINAL = "_candidate_ordinal"


def roster_ordinals(roster: DataFrame) -> DataFrame:
    """Roster with a dense integer ordinal per candidate id. The roster is a
    bounded dimension (checked before it is broadcast), so ranking it in
    one window is cheap."""
    rank = F.dense_rank().over(Window.orderBy("candidate_id"))
    return roster.withColumn(ORDINAL, rank.cast("int"))


def tag_candidates(votes: DataFrame, ordinals: DataFrame, how: str = "left") -> DataFrame:
    """Add the ordinal of the roster candidate ``voted_to`` names exactly
    (NULL when none; ``how="inner"`` keeps matched votes only)."""
    side = bounded_broadcast(ordinals.select(F.col("candidate_id").alias("_cid"), ORDINAL))
    return votes.join(side, votes["voted_to"] == side["_cid"], how).drop("_cid")


def with_roster_columns(counts: DataFrame, ordinals: DataFrame, columns: list[str]) -> DataFrame:
    """Join roster columns back to per-ordinal results (NULL ordinal: NULL
    columns)."""
    side = bounded_broadcast(ordinals.select(ORDINAL, *columns))
    return counts.join(side, ORDINAL, "left")
