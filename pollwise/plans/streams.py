"""Named streaming jobs, run to completion over the landed topics.

Each function takes ``(spark, tables_dir)``, streams the landed topic files
of that folder through the job (trigger ``availableNow``: every record
present, then stop), and returns the job's output table. Checkpoints and
outputs go to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``). In production the same ``start_*`` functions run
with a processing-time trigger against a broker topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators.changelog import (
    PER_CANDIDATE,
    PER_CANDIDATE_GENDER,
    PER_GENDER,
    TOPIC_KEYS,
    decode_tally_feed,
)
from pollwise.operators.decode import producer_messages
from pollwise.operators.registry import assign_vote_choices
from pollwise.operators.results import latest_per_key, merged_latest_totals
from pollwise.plans.common import DECODED_VOTES_SQL, registry, roster
from pollwise.plans.tallies import checked_roster
from pollwise.session import ensure_utc, new_work_dir
from pollwise.sources.tables import PROFILE_PAGES, TALLY_FEED, VOTE_MESSAGES, table_path
from pollwise.streaming import results as live
from pollwise.streaming import tallies as tl
from pollwise.streaming import votes as sv
from pollwise.streaming.addresses import read_address_history, start_address_history
from pollwise.streaming.sources import landed_topic_stream
from pollwise.streaming.tables import is_directory, is_finished, read_latest, read_log

RUN_ONCE = {"availableNow": True}


def topic_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a landed table, stored either as one Parquet file or as a
    folder of Parquet files."""
    ensure_utc(spark)
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return landed_topic_stream(spark, path)
    return landed_topic_stream(spark, tables_dir.rstrip("/"), f"{name}.parquet")


def _final_totals(spark: SparkSession, changelog_dir: str, topic: str) -> DataFrame:
    """Compact a published changelog to each key's latest total."""
    records = decode_tally_feed(tl.read_changelog(spark, changelog_dir).where(F.col("topic") == topic))
    keys = TOPIC_KEYS[topic]
    detail = [c for c in tl.TALLY_KEYS[topic] if c not in keys]
    return latest_per_key(records, keys, detail + ["total_votes"]).select(*tl.TALLY_KEYS[topic], "total_votes")


def _run_tally(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    work = new_work_dir(spark, topic)
    cands = checked_roster(spark, tables_dir) if topic != PER_GENDER else None
    query = tl.start_tally(
        topic_stream(spark, tables_dir, VOTE_MESSAGES), cands, topic,
        f"{work}/changelog", f"{work}/checkpoints/{topic}", RUN_ONCE,
    )
    query.awaitTermination()
    return _final_totals(spark, f"{work}/changelog", topic)


def stream_votes_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per candidate as a stream publishing changed totals; returns each candidate's final total."""
    return _run_tally(spark, tables_dir, PER_CANDIDATE)


def stream_votes_per_candidate_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per candidate and gender as a stream; returns each pair's final total."""
    return _run_tally(spark, tables_dir, PER_CANDIDATE_GENDER)


def stream_votes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per gender as a stream; returns each gender's final total."""
    return _run_tally(spark, tables_dir, PER_GENDER)


def _run_tally_job(spark: SparkSession, tables_dir: str) -> str:
    work = new_work_dir(spark, "tally_job")
    query = tl.start_tally_job(
        topic_stream(spark, tables_dir, VOTE_MESSAGES), checked_roster(spark, tables_dir),
        f"{work}/changelog", f"{work}/checkpoint", RUN_ONCE,
    )
    query.awaitTermination()
    return f"{work}/changelog"


def run_tally_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three tallies from one decoded, enriched vote stream; returns the
    latest published total of every key of every tally."""
    changelog_dir = _run_tally_job(spark, tables_dir)
    records = decode_tally_feed(tl.read_changelog(spark, changelog_dir))
    return merged_latest_totals(records).select("topic", "candidate_id", "gender", "total_votes")


def publish_tally_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three tallies and return every published message: topic,
    batch id, offset, key and value."""
    changelog_dir = _run_tally_job(spark, tables_dir)
    return tl.read_changelog(spark, changelog_dir).select(
        "topic", "batch_id", "log_offset", "key", F.col("value").cast("string").alias("value"))


def refresh_live_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live result table refreshed from the changelog stream; returns the last version written."""
    work = new_work_dir(spark, "live_results")
    query = live.start_live_results(
        spark, topic_stream(spark, tables_dir, TALLY_FEED), roster(spark, tables_dir),
        f"{work}/live", f"{work}/checkpoint", RUN_ONCE,
    )
    query.awaitTermination()
    return read_latest(spark, f"{work}/live/results")


def merge_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming upsert of the changelogs into a table of latest totals; returns its last version."""
    work = new_work_dir(spark, "latest_totals")
    query = live.start_latest_totals(
        spark, topic_stream(spark, tables_dir, TALLY_FEED), f"{work}/table", f"{work}/checkpoint", RUN_ONCE)
    query.awaitTermination()
    return read_latest(spark, f"{work}/table")


def ingest_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw topic, decode each record, flag problems and land it; returns the landed votes."""
    work = new_work_dir(spark, "ingest_votes")
    query = sv.start_ingest(topic_stream(spark, tables_dir, VOTE_MESSAGES), f"{work}/votes",
                            f"{work}/quarantine", f"{work}/checkpoint", RUN_ONCE)
    query.awaitTermination()
    return read_log(spark, f"{work}/votes").drop("batch_id")


def stream_unmatched_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream out every record naming no roster candidate; returns the alert table."""
    work = new_work_dir(spark, "unmatched_alerts")
    query = sv.start_unmatched_alerts(topic_stream(spark, tables_dir, VOTE_MESSAGES),
                                      checked_roster(spark, tables_dir), f"{work}/alerts",
                                      f"{work}/checkpoint", RUN_ONCE)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/alerts")


def dedup_vote_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming first-vote-per-voter filter; returns each voter id's first record."""
    work = new_work_dir(spark, "first_votes")
    query = sv.start_first_votes(topic_stream(spark, tables_dir, VOTE_MESSAGES), f"{work}/log",
                                 f"{work}/checkpoint", RUN_ONCE)
    query.awaitTermination()
    return sv.read_first_votes(spark, f"{work}/log").select(
        "id", "log_partition", "log_offset", "msg_timestamp", "voted_to", "vote_timestamp")


def voter_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address periods of every person, merged into a stored table as profile pages arrive; returns the table."""
    work = new_work_dir(spark, "address_history")
    query = start_address_history(topic_stream(spark, tables_dir, PROFILE_PAGES), f"{work}/table", f"{work}/checkpoint", RUN_ONCE)
    query.awaitTermination()
    return read_address_history(spark, f"{work}/table")


def rehearse_election(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of election night: one seeded vote per registry line through topic, tallies and
    changelogs to the live results; returns these."""
    return run_rehearsal(spark, registry(spark, tables_dir), roster(spark, tables_dir), new_work_dir(spark, "rehearsal"))


def run_rehearsal(spark: SparkSession, voters: DataFrame, candidates: DataFrame, work: str, max_files: int | None = None) -> DataFrame:
    """Publish the stand-in votes, tally them as streams and build the results from the
    published totals. Each step goes on where it stopped when the run is repeated in
    the same folder ``work``; ``max_files`` limits the files that a micro-batch reads."""
    ensure_utc(spark)
    if not is_finished(spark, f"{work}/votes"):
        votes = producer_messages(assign_vote_choices(voters, candidates)).select(F.col("value").cast("binary").alias("value"))
        votes.write.mode("overwrite").parquet(f"{work}/votes")
    # Every message is a vote of its own, so there are no copies to remove.
    tl.start_tally_job(landed_topic_stream(spark, f"{work}/votes", max_files_per_trigger=max_files), candidates, f"{work}/changelog",
                       f"{work}/checkpoints/tallies", RUN_ONCE, drop_copies=False).awaitTermination()
    live.start_live_results(spark, landed_topic_stream(spark, f"{work}/changelog", max_files_per_trigger=max_files), candidates,
                            f"{work}/live", f"{work}/checkpoints/results", RUN_ONCE).awaitTermination()
    return read_latest(spark, f"{work}/live/results")


def stream_complete_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-candidate tally rewriting the whole result table each micro-batch; returns its last version."""
    work = new_work_dir(spark, "complete_snapshot")
    query = sv.start_complete_snapshot(topic_stream(spark, tables_dir, VOTE_MESSAGES),
                                       checked_roster(spark, tables_dir), f"{work}/table",
                                       f"{work}/checkpoint", RUN_ONCE)
    query.awaitTermination()
    return read_latest(spark, f"{work}/table")


def stream_vote_rate_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per event-time minute, emitted once the one-minute delay has passed; returns the finalised minutes."""
    work = new_work_dir(spark, "vote_rate")
    query = sv.start_vote_rate_by_minute(topic_stream(spark, tables_dir, VOTE_MESSAGES), f"{work}/table",
                                         f"{work}/checkpoint", RUN_ONCE)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/table")


# --- Final results in plain SQL (DuckDB), used to check the jobs. ----------

_W = "WITH " + DECODED_VOTES_SQL + ", "
_VOTE_COLUMNS = (
    "v.log_partition, v.log_offset, v.msg_timestamp, v.id, v.title, v.firstName, v.lastName, v.gender, v.age, "
    "v.city, v.state, v.country, v.postal_code, v.voter_photo_url, v.voted_to, v.vote_timestamp"
)

INGESTED_VOTES_SQL = _W + (
    "flags AS (SELECT log_partition, log_offset, value IS NULL AS no_value, try(decode(value)) IS NULL AS bad_bytes, "
    "coalesce(try(json_type(try(decode(value)))) = 'OBJECT', false) AS is_object FROM _rec) "
    "SELECT " + _VOTE_COLUMNS + ", CASE WHEN no_value THEN 'no_value' WHEN bad_bytes THEN 'bad_bytes' "
    "WHEN NOT is_object THEN 'not_object' WHEN v.voted_to IS NULL THEN 'no_candidate' "
    "WHEN v.vote_timestamp IS NULL THEN 'bad_time' END AS problem "
    "FROM votes v JOIN flags f ON f.log_partition = v.log_partition AND f.log_offset = v.log_offset"
)

UNMATCHED_VOTE_ALERTS_SQL = _W.rstrip(", ") + (
    " SELECT log_partition, log_offset, msg_timestamp, id, voted_to FROM votes v "
    "WHERE NOT EXISTS (SELECT 1 FROM candidate_roster c WHERE c.candidate_id = v.voted_to)"
)

FIRST_VOTE_PER_VOTER_SQL = _W + (
    "f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_timestamp, log_partition, log_offset) AS rn "
    "FROM votes WHERE id IS NOT NULL AND id <> '') "
    "SELECT id, log_partition, log_offset, msg_timestamp, voted_to, vote_timestamp FROM f WHERE rn = 1"
)
