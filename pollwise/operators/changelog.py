"""Tally changelogs: decoding, compaction and ordered scans.

A changelog topic carries absolute totals for the keys that changed in each
micro-batch. Readers replace, never add: the latest record of a key (by its
order column ``seq``) holds the key's current total. At-least-once delivery
can repeat a batch, which repeats totals but never lowers them.

Scans in changelog order (running leader, previous record of a key) are
computed as segmented scans: records are cut into equal ``seq`` ranges of about
a million records, however sparse the offsets are; each range is scanned in its own
task, and then the records at the edges of the ranges, two for each, are scanned
together to carry the state across. No scan funnels a whole topic, or a whole hot
key, through one task, and the records are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import WindowSpec

PER_CANDIDATE = "votes_per_candidate"
PER_CANDIDATE_GENDER = "votes_per_candidates_by_gender"
PER_GENDER = "votes_by_gender"
TOPICS = [PER_CANDIDATE, PER_CANDIDATE_GENDER, PER_GENDER]

TOPIC_KEYS = {
    PER_CANDIDATE: ["candidate_id"],
    PER_CANDIDATE_GENDER: ["candidate_id", "gender"],
    PER_GENDER: ["gender"],
}
# Group keys of each tally: the topic's keys and what its messages say about them.
TALLY_KEYS = {
    PER_CANDIDATE: ["candidate_id", "candidate_name", "party", "photo_url"],
    PER_CANDIDATE_GENDER: ["candidate_id", "gender"],
    PER_GENDER: ["gender"],
}
MEMBERS = ["candidate_id", "candidate_name", "party", "photo_url", "gender"]

# Records per scan segment. A segment is scanned by one task.
SEGMENT_SIZE = 1_000_000

_MESSAGE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in MEMBERS]
    + [StructField("total_votes", LongType())]
)


def decode_tally_feed(feed: DataFrame) -> DataFrame:
    """One row per changelog message: topic, ``seq`` (the offset within the
    topic), publish time and the decoded members; absent members are NULL."""
    message = F.from_json(F.col("value").cast("string"), _MESSAGE_SCHEMA)
    return feed.select(
        "topic",
        F.col("log_offset").cast("bigint").alias("seq"),
        "msg_timestamp",
        message.alias("_m"),
    ).select("topic", "seq", "msg_timestamp", *[F.col(f"_m.{m}").alias(m) for m in MEMBERS],
             F.col("_m.total_votes").alias("total_votes"))


def topic_records(changelog: DataFrame, topic: str) -> DataFrame:
    return changelog.where(F.col("topic") == F.lit(topic))


def latest_per_key(records: DataFrame, keys: list[str], columns: list[str], order: str = "seq") -> DataFrame:
    """Compact a changelog: per key (NULL a key of its own), the columns of
    the record with the highest ``order``. Partial aggregation keeps one row
    per key per task before the shuffle, so hot keys are cheap."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns + [order]]), F.col(order))
    return records.groupBy(*keys).agg(latest.alias("_l")).select(
        *keys, *[F.col(f"_l.{c}").alias(c) for c in columns + [order]]
    )


def segment_width(records: DataFrame, order: str = "seq", rows: int = SEGMENT_SIZE) -> int:
    """Width of the ranges of ``order`` that hold about ``rows`` records each."""
    found = records.agg(F.min(order).alias("low"), F.max(order).alias("high"), F.count(order).alias("n")).first()
    if not found.n:
        return 1
    span = found.high - found.low + 1
    return max(1, min(span, span * rows // found.n))


def _segment(seq: Column, size: int) -> Column:
    return F.floor(seq / F.lit(size)).cast("bigint")


def neighbor_in_key(
    records: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str],
    segment: Column,
    direction: str = "previous",
) -> DataFrame:
    """Add ``<direction>_<c>`` for each of ``columns`` (and of ``order``):
    the values of the nearest record of the same key (NULL-safe) before it
    (``previous``) or after it (``next``) in ``order``.

    ``segment`` must grow with ``order`` (for example a range of ``seq`` or
    a day of a timestamp). The window runs per (key, segment), then once more
    over the first and last records of all segments of a key, so one key
    holding most records still spreads over many tasks.
    """
    forward = direction == "previous"
    carried = columns + [c for c in order if c not in columns]
    ordering = [F.col(c).asc() if forward else F.col(c).desc() for c in order]
    df, within, across = _with_edges(records, keys, ordering, segment)
    for c in carried:
        df = df.withColumn(f"{direction}_{c}", F.lag(c).over(within))
    for c in carried:
        name = f"{direction}_{c}"
        df = df.withColumn(name, F.when(F.col("_first"), F.lag(c).over(across)).otherwise(F.col(name)))
    return df.drop("_seg", "_first", "_inner")


def _with_edges(records: DataFrame, keys: list[str], ordering: list[Column], segment: Column) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """``records`` with their segment, a window within segments, and one across them.

    The latter brings the first and last records of all segments of a key together
    (``_inner`` is NULL for them), and leaves the others where they are.
    """
    within = Window.partitionBy(*keys, "_seg").orderBy(*ordering)
    df = records.withColumn("_seg", segment).withColumn("_first", F.row_number().over(within) == 1)
    is_last = F.lead(F.lit(True)).over(within).isNull()
    df = df.withColumn("_inner", F.when(~(F.col("_first") | is_last), F.col("_seg")))
    return df, within, Window.partitionBy(*keys, "_inner").orderBy(*ordering)


def previous_in_key(
    records: DataFrame,
    keys: list[str],
    columns: list[str],
    order: str = "seq",
    segment_size: int | None = None,
) -> DataFrame:
    """Add ``previous_<c>`` for each column (and ``previous_<order>``): the
    values of the latest earlier record of the same key by ``order``, scanned
    in ranges of ``segment_size`` (see :func:`segment_width`)."""
    segment_size = segment_size or segment_width(records, order)
    return neighbor_in_key(records, keys, [order], columns, _segment(F.col(order), segment_size))


def running_leader(
    records: DataFrame, order: str = "seq", segment_size: int | None = None
) -> DataFrame:
    """Running arg-max over a per-candidate changelog, in ``order``.

    ``leader_votes`` is the greatest total up to each record; ``leader_id``
    the candidate of the first record that reached it. A record takes the
    lead only with a strictly greater total. Adds ``previous_leader_id``, the
    leader before the record.
    """
    segment_size = segment_size or segment_width(records, order)
    df, within, across = _with_edges(records, [], [F.col(order)], _segment(F.col(order), segment_size))
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (
        df.withColumn("_prior_max", F.max("total_votes").over(before))
        .withColumn("_takes", F.col("_prior_max").isNull() | (F.col("total_votes") > F.col("_prior_max")))
        .withColumn("_local_votes", F.max("total_votes").over(upto))
        .withColumn("_local_id", F.last(F.when(F.col("_takes"), F.col("candidate_id")), ignorenulls=True).over(upto))
        .withColumn("_local_prev", F.last(F.when(F.col("_takes"), F.col("candidate_id")), ignorenulls=True).over(before))
    )
    # The leader at the end of the earlier segments: the greatest total at their edges, the first one among equals.
    earlier = F.max_by(F.struct("_local_votes", "_local_id"), F.struct(F.col("_local_votes"), -F.col(order))).over(
        across.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_carry", F.when(F.col("_first"), earlier)).withColumn("_carry", F.first("_carry").over(upto))

    carry_votes, carry_id = F.col("_carry._local_votes"), F.col("_carry._local_id")
    carried_wins = carry_votes.isNotNull() & (carry_votes >= F.col("_local_votes"))
    # Before the record: the carried leader wins unless this segment already
    # beat it with an earlier record.
    prior_local = F.col("_prior_max")
    prev_carried = carry_votes.isNotNull() & (prior_local.isNull() | (carry_votes >= prior_local))
    return df.select(
        *[c for c in records.columns],
        F.when(carried_wins, carry_id).otherwise(F.col("_local_id")).alias("leader_id"),
        F.when(carried_wins, carry_votes).otherwise(F.col("_local_votes")).alias("leader_votes"),
        F.when(prev_carried, carry_id).otherwise(F.col("_local_prev")).alias("previous_leader_id"),
    )
