"""Vote stream jobs besides the tallies: landing decoded votes, alerting on
unmatched votes, first-vote-per-voter filtering, full-table snapshots and
per-minute vote rates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators.changelog import PER_CANDIDATE
from pollwise.operators.decode import decode_votes, decode_votes_with_problem
from pollwise.operators.joins import bounded_broadcast
from pollwise.operators.voters import first_vote_changes
from pollwise.sources.tables import RECORD_KEYS
from pollwise.streaming.copies import without_copies
from pollwise.streaming.tables import VersionWriter, read_log, write_batch
from pollwise.streaming.tallies import EVENT_TIME_DELAY, tally_stream


def _default(trigger: dict | None) -> dict:
    return trigger or {"processingTime": "0 seconds"}


def ingest_writer(votes_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function landing decoded votes, and the records with a
    problem in a quarantine table as well; per-batch folders make a replayed
    batch overwrite its own output."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        write_batch(batch, votes_dir, batch_id)
        write_batch(batch.where(F.col("problem").isNotNull()), quarantine_dir, batch_id)
        batch.unpersist()

    return land


def _records(df: DataFrame, drop_copies: bool) -> DataFrame:
    """The stream's records, exact copies (same partition and offset) once. Only a
    replayed landed table holds any: a broker never delivers two records at one
    position, so broker-fed jobs pass ``drop_copies=False`` and keep no state for it."""
    return without_copies(df) if drop_copies else df


def start_ingest(
    raw: DataFrame, votes_dir: str, quarantine_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    drop_copies: bool = True,
) -> StreamingQuery:
    """Decode the raw vote topic with the fixed vote schema, flag bad records
    and land the result; exact copies of a record are landed once."""
    decoded = decode_votes_with_problem(_records(raw, drop_copies))
    return (
        decoded.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ingest_writer(votes_dir, quarantine_dir))
        .trigger(**_default(trigger))
        .queryName("ingest_votes")
        .start()
    )


def start_unmatched_alerts(
    raw: DataFrame, roster: DataFrame, alerts_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    drop_copies: bool = True,
) -> StreamingQuery:
    """Append every record whose ``voted_to`` matches no roster id (exactly)
    to an alert table as it arrives; the file sink's commit log keeps a
    restart from writing an alert twice."""
    ids = bounded_broadcast(roster.select("candidate_id"))
    decoded = _records(decode_votes(raw, ["id", "voted_to"]), drop_copies)
    alerts = decoded.join(ids, decoded["voted_to"] == ids["candidate_id"], "left_anti").select(
        *RECORD_KEYS, "msg_timestamp", "id", "voted_to")
    return (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", alerts_dir).option("checkpointLocation", checkpoint_dir)
        .trigger(**_default(trigger)).queryName("unmatched_alerts").start()
    )


def first_votes_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending first votes; records without a
    voter id are dropped here, where the test cannot be pushed into decoding."""

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("id").isNotNull() & (F.col("id") != F.lit(""))), log_dir, batch_id)

    return append


def start_first_votes(raw: DataFrame, log_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each voter id's first record (by arrival time, partition,
    offset) in checkpointed per-id state.

    The minimum is a streaming aggregate, combined map-side, so a flooding
    voter costs one partial row per task. Each micro-batch appends to a
    per-batch log the ids whose first record came with it: an id appears once,
    and again only to correct it when an earlier record arrives late.
    :func:`read_first_votes` keeps the latest emission per id.
    """
    decoded = decode_votes(raw, ["id", "voted_to", "vote_timestamp"]).withColumn("seen_at", F.current_timestamp())
    first = first_vote_changes(decoded)
    return (
        first.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(first_votes_writer(log_dir))
        .trigger(**_default(trigger)).queryName("first_votes").start()
    )


def read_first_votes(spark: SparkSession, log_dir: str) -> DataFrame:
    log = read_log(spark, log_dir)
    cols = [c for c in log.columns if c not in ("id", "batch_id")]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return log.groupBy("id").agg(latest.alias("_r")).select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def snapshot_writer(spark: SparkSession, table_dir: str) -> Callable[[DataFrame, int], None]:
    table = VersionWriter(spark, table_dir)

    def replace(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return replace


def start_complete_snapshot(
    raw: DataFrame, roster: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    drop_copies: bool = True,
) -> StreamingQuery:
    """Per-candidate tally that writes the whole result table (every group
    seen so far) as a new version after each micro-batch; ``read_latest``
    gives the newest complete one."""
    tally = tally_stream(raw, roster, PER_CANDIDATE, drop_copies)
    return (
        tally.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(snapshot_writer(raw.sparkSession, table_dir))
        .trigger(**_default(trigger)).queryName("complete_snapshot").start()
    )


def vote_rate_by_minute(raw: DataFrame, delay: str = EVENT_TIME_DELAY, drop_copies: bool = True) -> DataFrame:
    """Votes per one-minute event-time window. A window is emitted once the
    event-time delay has passed its end; votes arriving later are dropped."""
    decoded = _records(decode_votes(raw, ["vote_timestamp"], keep=RECORD_KEYS), drop_copies)
    timed = decoded.withWatermark("vote_timestamp", delay)
    # Records without a vote time fall in a NULL window, which never closes
    # and is never emitted; testing the time right after decoding would be
    # pushed into the decoding step and re-run the JSON parse.
    return timed.groupBy(F.window("vote_timestamp", "1 minute")).agg(F.count(F.lit(1)).alias("total_votes")).select(
        F.col("window.start").alias("minute"), F.col("window.end").alias("minute_end"), "total_votes")


def start_vote_rate_by_minute(
    raw: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, drop_copies: bool = True
) -> StreamingQuery:
    return (
        vote_rate_by_minute(raw, drop_copies=drop_copies).writeStream.format("parquet").outputMode("append")
        .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
        .trigger(**_default(trigger)).queryName("vote_rate_by_minute").start()
    )

