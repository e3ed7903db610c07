"""Running vote tallies as Structured Streaming queries.

Each tally keeps one counter per key in checkpointed state and publishes,
after every micro-batch, the absolute totals of the keys that changed (update
output mode): a changelog that readers replay by replacing values, never by
adding. A restart from the checkpoint resumes offsets and counters, so no
record is lost or counted twice.

Pipeline: raw records -> decode only the fields the tallies read -> drop exact
copies of a record (same partition and offset) -> declare event time with a
one-minute delay -> join the roster (broadcast, size checked) -> count per
key -> publish. :func:`start_tally_job` keeps all three tallies in one such
query, counted over grouping sets; :func:`start_tally` runs one alone.

The event-time delay evicts nothing here: no tally key holds event time, so
late votes still count.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators.changelog import PER_CANDIDATE, PER_CANDIDATE_GENDER, PER_GENDER, TALLY_KEYS, TOPIC_KEYS, TOPICS
from pollwise.operators.decode import decode_votes
from pollwise.operators.tallies import TOTAL, count_by, enrich_votes, tallies_by_topic
from pollwise.sources.files import publish_to_broker
from pollwise.sources.tables import RECORD_KEYS
from pollwise.streaming.copies import without_copies
from pollwise.streaming.sources import to_broker_messages
from pollwise.streaming.tables import batch_folder

EVENT_TIME_DELAY = "1 minute"
# Changelog offsets: batch id times this stride plus the rank of the key in
# the batch, so offsets order records by batch first.
SEQ_STRIDE = 1_000_000_000

_FIELDS = {
    PER_CANDIDATE: ["voted_to", "vote_timestamp"],
    PER_CANDIDATE_GENDER: ["gender", "voted_to", "vote_timestamp"],
    PER_GENDER: ["gender", "vote_timestamp"],
}


def vote_event_stream(
    raw: DataFrame, fields: list[str], delay: str = EVENT_TIME_DELAY, drop_copies: bool = True
) -> DataFrame:
    """Decoded vote records with event time declared.

    With ``drop_copies``, exact copies of a record (a landed table that holds
    a record twice) collapse. A broker never delivers two records with one
    (partition, offset), so a broker-fed job can turn it off.
    ``vote_timestamp`` must be among ``fields``.
    """
    # Decoding first lets the copy-removing shuffle move the few decoded
    # fields instead of whole payloads.
    decoded = decode_votes(raw, fields, keep=RECORD_KEYS if drop_copies else [])
    deduped = without_copies(decoded) if drop_copies else decoded
    return deduped.withWatermark("vote_timestamp", delay)


def tally_stream(raw: DataFrame, roster: DataFrame | None, topic: str, drop_copies: bool = True) -> DataFrame:
    """The running count for one tally topic."""
    events = vote_event_stream(raw, _FIELDS[topic], drop_copies=drop_copies)
    if topic != PER_GENDER:
        events = enrich_votes(events, roster)
    return count_by(events, TALLY_KEYS[topic])


def all_tallies(raw: DataFrame, roster: DataFrame, drop_copies: bool = True) -> DataFrame:
    """The running counts of all three tallies: each record is decoded and joined
    once and counted under its key of every topic. Columns: topic, all keys, total."""
    events = enrich_votes(vote_event_stream(raw, ["gender", "voted_to", "vote_timestamp"], drop_copies=drop_copies), roster)
    return tallies_by_topic(events, TALLY_KEYS)


def changelog_rows(batch: DataFrame, batch_id: int, topic: str, stride: int = SEQ_STRIDE) -> DataFrame:
    """A micro-batch's changed totals as keyed JSON messages.

    ``key`` is the JSON of the group key and ``value`` the JSON of the whole
    row (NULL fields left out, as readers expect). Offsets order the records
    by batch, then by key. A batch holds at most one row per tally key, so
    ranking it in one window is cheap. A batch with more keys than its range of
    offsets fails instead of mixing its records with the next batch's.
    """
    keys = TOPIC_KEYS[topic]
    key_json = F.to_json(F.struct(*[F.col(k) for k in keys]))
    nth = F.row_number().over(Window.orderBy(key_json)) - 1
    too_many = F.raise_error(F.lit(f"a batch of {topic} changed more than {stride} keys")).cast("int")
    rank = F.when(nth < stride, nth).otherwise(too_many)
    return batch.select(
        F.lit(0).alias("log_partition"),
        (F.lit(batch_id).cast("bigint") * F.lit(stride) + rank).alias("log_offset"),
        F.current_timestamp().alias("msg_timestamp"),
        key_json.alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in batch.columns])).cast("binary").alias("value"),
    )


def changelog_writer(changelog_dir: str, topic: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function publishing a tally's changes as files: one
    folder per topic and batch, overwritten on replay (idempotent)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = changelog_rows(batch, batch_id, topic)
        rows.write.mode("overwrite").parquet(batch_folder(f"{changelog_dir}/topic={topic}", batch_id))

    return publish


def broker_writer(bootstrap_servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function publishing a tally's changes to a broker topic.
    A replayed batch is sent again with the same headers, so readers that keep
    the latest record of a key see no difference."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_to_broker(broker_changes(batch, batch_id, topic), bootstrap_servers, topic)

    return publish


def broker_changes(batch: DataFrame, batch_id: int, topic: str) -> DataFrame:
    """A micro-batch's changed totals as a broker takes them: key, value, headers and topic."""
    return to_broker_messages(changelog_rows(batch, batch_id, topic).withColumn("batch_id", F.lit(batch_id)), topic)


def start_tally(
    raw: DataFrame,
    roster: DataFrame | None,
    topic: str,
    changelog_dir: str | None,
    checkpoint_dir: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    drop_copies: bool = True,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start one tally query publishing to ``changelog_dir``, or through
    ``publish`` (see :func:`broker_writer`); its counters and offsets live in
    ``checkpoint_dir``."""
    writer = (
        tally_stream(raw, roster, topic, drop_copies)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish or changelog_writer(changelog_dir, topic))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
    return writer.start()


def fan_out(publishers: dict[str, Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function handing each topic's changed totals to its own
    publisher. When one fails the query fails, and a restart publishes the whole batch again."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for topic, send in publishers.items():
                send(batch.where(F.col("topic") == topic).select(*TALLY_KEYS[topic], TOTAL), batch_id)
        finally:
            batch.unpersist()

    return publish


def start_tally_job(
    raw: DataFrame,
    roster: DataFrame,
    changelog_dir: str | None,
    checkpoint_dir: str,
    trigger: dict | None = None,
    drop_copies: bool = True,
    publishers: dict[str, Callable[[DataFrame, int], None]] | None = None,
) -> StreamingQuery:
    """Start the three tallies as one query over one decoded, enriched stream.

    Their counters share a state store in ``checkpoint_dir``, so they never
    disagree about which votes are counted, and stop together. Each topic is
    published to ``changelog_dir``, or through its entry of ``publishers``."""
    publishers = publishers or {topic: changelog_writer(changelog_dir, topic) for topic in TOPICS}
    return (
        all_tallies(raw, roster, drop_copies)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(fan_out(publishers))
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .queryName("tallies")
        .start()
    )


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends. When one fails, stop the others and raise
    its error, so no query runs on alone unnoticed."""
    pending = list(queries)
    while pending:
        for query in list(pending):
            if query.isActive:
                continue
            pending.remove(query)
            error = query.exception()
            if error is not None:
                for other in pending:
                    other.stop()
                raise error
        if pending:
            time.sleep(poll_seconds)


def read_changelog(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The published changelog of all topics: topic, batch_id and the
    message columns (same shape as a landed changelog topic)."""
    return spark.read.option("basePath", changelog_dir).parquet(f"{changelog_dir}/topic=*/batch_id=*")
