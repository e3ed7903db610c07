"""Result tables derived from the published tally changelog: latest totals,
scoreboard, leader, gender views. They replace the callbacks of a live
dashboard with DataFrame operators that any reader (batch job, streaming
``foreachBatch`` or a BI tool) can run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.text import STRICT_JSON, in_array, is_braced
from pollwise.functions.times import parse_vote_time
from pollwise.operators.changelog import (
    PER_CANDIDATE,
    PER_CANDIDATE_GENDER,
    PER_GENDER,
    latest_per_key,
    previous_in_key,
    running_leader,
    segment_width,
    topic_records,
)
from pollwise.operators.decode import payload_text
from pollwise.operators.joins import bounded_broadcast

# Exact gender values shown in the two-slice gender views.
SHOWN_GENDERS = ("male", "female")


def latest_candidate_totals(changelog: DataFrame) -> DataFrame:
    records = topic_records(changelog, PER_CANDIDATE)
    return latest_per_key(records, ["candidate_id"], ["candidate_name", "party", "photo_url", "total_votes"])


def latest_candidate_gender_totals(changelog: DataFrame) -> DataFrame:
    records = topic_records(changelog, PER_CANDIDATE_GENDER)
    return latest_per_key(records, ["candidate_id", "gender"], ["total_votes"])


def latest_gender_totals(changelog: DataFrame) -> DataFrame:
    records = topic_records(changelog, PER_GENDER)
    return latest_per_key(records, ["gender"], ["total_votes"])


def merged_latest_totals(changelog: DataFrame) -> DataFrame:
    """Latest total of every key of all three topics, in one table keyed by
    (topic, candidate_id, gender)."""
    return latest_per_key(changelog, ["topic", "candidate_id", "gender"], ["total_votes"])


def scoreboard(roster: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per roster candidate with its latest total, 0 when none.
    ``roster_pos`` keeps the order of the candidates file."""
    totals = latest.where(F.col("candidate_id").isNotNull()).select("candidate_id", "total_votes")
    return (
        roster.select("candidate_id", "candidate_name", "party", "roster_pos")
        .join(totals, "candidate_id", "left")
        .select("candidate_id", "candidate_name", "party", "roster_pos",
                F.coalesce(F.col("total_votes"), F.lit(0).cast("bigint")).alias("total_votes"))
    )


def leading_record(changelog: DataFrame) -> DataFrame:
    """At most one row: the per-candidate record with the greatest total,
    the earliest (smallest ``seq``) among equals. A top-1 that keeps one
    candidate row per task; no full sort."""
    records = topic_records(changelog, PER_CANDIDATE).where(F.col("candidate_id").isNotNull())
    return records.orderBy(F.desc("total_votes"), F.asc("seq")).limit(1).select("candidate_id", "total_votes", "seq")


def current_leader(changelog: DataFrame, roster: DataFrame) -> DataFrame:
    """The leader with name, party and photo from the roster."""
    card = bounded_broadcast(roster.select("candidate_id", "candidate_name", "party", "photo_url"))
    return leading_record(changelog).join(card, "candidate_id", "left").select(
        "candidate_id", "candidate_name", "party", "photo_url", "total_votes"
    )


def leader_by_record(changelog: DataFrame) -> DataFrame:
    """Leader after each per-candidate record, in changelog order."""
    records = topic_records(changelog, PER_CANDIDATE)
    known = records.where(F.col("candidate_id").isNotNull())
    # Measured without the filter, which would decode every message.
    width = segment_width(records)
    return running_leader(known.select("seq", "msg_timestamp", "candidate_id", "total_votes"), segment_size=width)


def lead_changes(changelog: DataFrame) -> DataFrame:
    """Records after which the leader differs from the leader before them."""
    led = leader_by_record(changelog)
    changed = F.col("previous_leader_id").isNull() | (F.col("leader_id") != F.col("previous_leader_id"))
    return led.where(changed).select("seq", "msg_timestamp", "leader_id", "previous_leader_id", "leader_votes")


def gender_pivot(roster: DataFrame, latest_pairs: DataFrame, genders: tuple[str, ...] = SHOWN_GENDERS) -> DataFrame:
    """Male and female totals per roster candidate, zero-filled, with
    ``name_pos``, the position by name descending then id."""
    shown = latest_pairs.where(F.col("candidate_id").isNotNull() & F.col("gender").isin(*genders))
    pivoted = shown.groupBy("candidate_id").pivot("gender", list(genders)).agg(F.first("total_votes"))
    out = roster.select("candidate_id", "candidate_name").join(pivoted, "candidate_id", "left")
    # The roster is a bounded dimension table (checked before any broadcast),
    # so ranking it in one window is cheap.
    by_name = Window.orderBy(F.desc("candidate_name"), F.asc("candidate_id"))
    return out.select(
        "candidate_id",
        "candidate_name",
        *[F.coalesce(F.col(g), F.lit(0)).cast("bigint").alias(f"{g}_votes") for g in genders],
        F.row_number().over(by_name).alias("name_pos"),
    )


def gender_totals(latest_genders: DataFrame, genders: tuple[str, ...] = SHOWN_GENDERS) -> DataFrame:
    """Always one row per shown gender, labelled ``<gender>_votes``, 0 when
    nothing was published; also carries each gender's percentage share of
    the shown genders' sum (NULL when that sum is 0)."""
    sums = latest_genders.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("gender") == F.lit(g), F.col("total_votes"))), F.lit(0))
            .cast("bigint").alias(g)
            for g in genders
        ]
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(f"{g}_votes").alias("label"), F.col(g).alias("total_votes")) for g in genders]))
    denominator = sum((F.col(g) for g in genders[1:]), F.col(genders[0]))
    return sums.select(stacked.alias("_s"), denominator.alias("_all")).select(
        "_s.label",
        "_s.total_votes",
        F.try_divide(F.col("_s.total_votes") * F.lit(100.0), F.col("_all")).alias("percent"),
    )


def changelog_replays(changelog: DataFrame) -> DataFrame:
    """Records repeating the previous total of their key: replayed batches."""
    keys = ["topic", "candidate_id", "gender"]
    prev = previous_in_key(changelog.select(*keys, "seq", "total_votes"), keys, ["total_votes"])
    return prev.where(F.col("previous_seq").isNotNull() & (F.col("total_votes") == F.col("previous_total_votes"))).select(
        "topic", "seq", "previous_seq", "candidate_id", "gender", "total_votes"
    )


def regressing_totals(changelog: DataFrame) -> DataFrame:
    """Records whose total is below the previous total of their key."""
    keys = ["topic", "candidate_id", "gender"]
    prev = previous_in_key(changelog.select(*keys, "seq", "total_votes"), keys, ["total_votes"])
    return prev.where(F.col("total_votes") < F.col("previous_total_votes")).select(
        "topic", "seq", "candidate_id", "gender", "total_votes",
        F.col("previous_total_votes").alias("previous_total"),
    )


def live_results(roster: DataFrame, changelog: DataFrame) -> DataFrame:
    """The live result table: per roster candidate its latest total, male and
    female totals, and whether it is the current leader."""
    board = scoreboard(roster, latest_candidate_totals(changelog)).drop("roster_pos")
    split = gender_pivot(roster, latest_candidate_gender_totals(changelog)).select(
        "candidate_id", "male_votes", "female_votes"
    )
    leader = leading_record(changelog).select(F.col("candidate_id").alias("_leader"))
    return (
        board.join(split, "candidate_id", "left")
        .join(leader, F.col("candidate_id") == F.col("_leader"), "left")
        .select("candidate_id", "candidate_name", "party", "total_votes",
                "male_votes", "female_votes", F.col("_leader").isNotNull().alias("is_leader"))
    )


def reconcile_totals(roster: DataFrame, feed_latest: DataFrame, recount: DataFrame) -> DataFrame:
    """Published latest totals against a recount, per candidate id (the NULL
    unmatched group one key), with whether the id is on the roster."""
    zero = F.lit(0).cast("bigint")
    parts = (
        feed_latest.select("candidate_id", F.col("total_votes").alias("feed"), zero.alias("recount"), F.lit(False).alias("listed"))
        .unionByName(recount.select("candidate_id", zero.alias("feed"), F.col("total_votes").alias("recount"), F.lit(False).alias("listed")))
        .unionByName(roster.select("candidate_id", zero.alias("feed"), zero.alias("recount"), F.lit(True).alias("listed")))
    )
    agg = parts.groupBy("candidate_id").agg(
        F.sum("feed").alias("feed_total"), F.sum("recount").alias("recount_total"), F.max("listed").alias("on_roster")
    )
    return agg.select(
        "candidate_id", "feed_total", "recount_total",
        (F.col("recount_total") - F.col("feed_total")).alias("difference"), "on_roster",
    )


def tally_lag_by_batch(feed: DataFrame) -> DataFrame:
    """Per published micro-batch (topic, batch_id): when it was first published,
    the latest vote time it counted, and the seconds between them.

    ``feed`` has topic, batch_id, msg_timestamp and value. A message that is no
    JSON object, or names no time as ``yyyy-MM-dd HH:mm:ss``, counts towards the
    publication only; a batch without any vote time has a NULL lag.
    """
    text = payload_text(F.col("value"))
    message = F.from_json(in_array(text), "array<struct<last_vote_timestamp: string>>", STRICT_JSON)
    named = F.when(is_braced(text) & (F.size(message) == 1), F.get(message, F.lit(0))["last_vote_timestamp"])
    read = feed.select("topic", "batch_id", "msg_timestamp", named.alias("_named"))
    time = F.when(F.col("_named").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]"), parse_vote_time(F.col("_named")))
    batches = read.groupBy("topic", "batch_id").agg(
        F.min("msg_timestamp").alias("published_at"), F.max(time).alias("latest_vote_time"))
    lag = (F.unix_micros("published_at") - F.unix_micros("latest_vote_time")) / F.lit(1_000_000.0)
    return batches.withColumn("lag_seconds", lag)
