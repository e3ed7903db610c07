"""Live result tables maintained from a changelog stream.

Result views (latest totals, gender split, leader) cannot follow a streaming
aggregate directly, so each micro-batch merges its changelog records into a
small keyed snapshot and rebuilds the result table from it, each as a new
table version. Per key the snapshot keeps the latest record and the first
record that reached the key's highest total, which is all the leader rule
needs: no history is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators.changelog import MEMBERS, decode_tally_feed
from pollwise.operators.results import live_results, merged_latest_totals
from pollwise.streaming.tables import VersionWriter, read_version

REFRESH_EVERY = "5 seconds"
SNAPSHOT_KEYS = ["topic", "candidate_id", "gender"]
_DETAIL = [m for m in MEMBERS if m not in ("candidate_id", "gender")]


def merge_snapshot(previous: DataFrame | None, records: DataFrame) -> DataFrame:
    """Merge decoded changelog records into the per-key snapshot."""
    fresh = records.select(
        *SNAPSHOT_KEYS, *_DETAIL, "total_votes", "seq",
        F.col("total_votes").alias("top_total"), F.col("seq").alias("top_seq"),
    )
    rows = fresh if previous is None else previous.unionByName(fresh)
    latest = F.max_by(F.struct(*_DETAIL, "total_votes", "seq"), F.col("seq"))
    top = F.max_by(F.struct("top_total", "top_seq"), F.struct(F.col("top_total"), -F.col("top_seq")))
    return rows.groupBy(*SNAPSHOT_KEYS).agg(latest.alias("_l"), top.alias("_t")).select(
        *SNAPSHOT_KEYS, *[F.col(f"_l.{c}").alias(c) for c in _DETAIL + ["total_votes", "seq"]],
        "_t.top_total", "_t.top_seq",
    )


def snapshot_as_changelog(snapshot: DataFrame) -> DataFrame:
    """Latest and first-to-top records of each key, as changelog rows."""
    latest = snapshot.select(*SNAPSHOT_KEYS, *_DETAIL, "total_votes", "seq")
    top = snapshot.select(*SNAPSHOT_KEYS, *_DETAIL, F.col("top_total").alias("total_votes"), F.col("top_seq").alias("seq"))
    return latest.unionByName(top)


def live_results_writer(spark: SparkSession, roster: DataFrame, out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: merge the batch into snapshot version N and
    write result table version N. A replayed batch rebuilds the same
    version from version N-1."""
    snapshots, results = VersionWriter(spark, f"{out_dir}/snapshot"), VersionWriter(spark, f"{out_dir}/results")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        previous = read_version(spark, f"{out_dir}/snapshot", batch_id - 1) if batch_id > 0 else None
        snapshot = merge_snapshot(previous, decode_tally_feed(batch)).cache()
        snapshots.write(snapshot, batch_id)
        results.write(live_results(roster, snapshot_as_changelog(snapshot)), batch_id)
        snapshot.unpersist()

    return refresh


def start_live_results(
    spark: SparkSession,
    feed: DataFrame,
    roster: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Refresh the live result tables from a changelog stream, every five
    seconds by default."""
    return (
        feed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(live_results_writer(spark, roster, out_dir))
        .trigger(**(trigger or {"processingTime": REFRESH_EVERY}))
        .queryName("live_results")
        .start()
    )


def latest_totals_writer(spark: SparkSession, table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function upserting changelog records into a table of
    latest totals by (topic, candidate_id, gender); a record never replaces
    one with a higher ``seq``."""
    table = VersionWriter(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = merged_latest_totals(decode_tally_feed(batch)).select(*SNAPSHOT_KEYS, "total_votes", "seq")
        if batch_id > 0:
            fresh = read_version(spark, table_dir, batch_id - 1).unionByName(fresh)
            fresh = merged_latest_totals(fresh).select(*SNAPSHOT_KEYS, "total_votes", "seq")
        table.write(fresh, batch_id)

    return merge


def start_latest_totals(
    spark: SparkSession, feed: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    return (
        feed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(latest_totals_writer(spark, table_dir))
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .queryName("latest_totals")
        .start()
    )
