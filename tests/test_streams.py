"""Streaming jobs fed one delivery at a time, restarted from their
checkpoints between deliveries, compared with the batch results."""

import json
import os
import random
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import small_election as se
from oracle import normalized
from pollwise.operators import results as res
from pollwise.operators.changelog import decode_tally_feed
from pollwise.plans import recounts, results, tallies
from pollwise.streaming import results as live
from pollwise.streaming import tallies as tl
from pollwise.streaming import votes as sv
from pollwise.streaming.copies import is_covered, merge_ranges, without_copies
from pollwise.streaming.sources import broker_records, landed_topic_stream
from pollwise.streaming.tables import read_latest, read_log, write_version

ONCE = {"availableNow": True}


def _deliveries(scratch):
    topic = f"{scratch}/vote_messages"
    os.makedirs(topic)
    se.write_tables(scratch)
    return topic


def test_ingest_lands_each_record_once_with_problems(spark, scratch):
    topic = _deliveries(scratch)
    for delivery in (1, 2, 3, 4):
        se.write_delivery(topic, delivery)
        if delivery == 4:
            # An exact copy of a record, landed again in a later file.
            rows = se.message_rows({1})[:1]
            pq.write_table(pa.Table.from_pylist(rows, se.MESSAGE_SCHEMA), f"{topic}/copy.parquet")
        sv.start_ingest(landed_topic_stream(spark, topic), f"{scratch}/votes", f"{scratch}/quarantine",
                        f"{scratch}/checkpoint", ONCE).awaitTermination()
    landed = read_log(spark, f"{scratch}/votes")
    assert landed.count() == 7
    assert landed.select("log_offset").distinct().count() == 7
    problems = {r.log_offset: r.problem for r in read_log(spark, f"{scratch}/quarantine").collect()}
    assert problems == {6: "not_object"}


def test_broker_fed_ingest_keeps_no_copy_state(spark, scratch):
    # A copy-free topic, as a broker delivers it: switching copy removal off
    # lands the same records without a per-record state store.
    topic = _deliveries(scratch)
    for delivery in (1, 2, 3, 4):
        se.write_delivery(topic, delivery)
        query = sv.start_ingest(landed_topic_stream(spark, topic), f"{scratch}/votes", f"{scratch}/quarantine",
                                f"{scratch}/checkpoint", ONCE, drop_copies=False)
        query.awaitTermination()
        assert query.recentProgress and all(not p["stateOperators"] for p in query.recentProgress)
    landed = read_log(spark, f"{scratch}/votes")
    assert sorted(r.log_offset for r in landed.collect()) == list(range(7))


def test_first_votes_keep_the_earliest_record_per_voter(spark, scratch):
    topic = _deliveries(scratch)
    # Deliver out of order: the repeat vote of v1 (delivery 3) first.
    for delivery in (3, 1, 2, 4):
        se.write_delivery(topic, delivery)
        sv.start_first_votes(landed_topic_stream(spark, topic), f"{scratch}/log", f"{scratch}/checkpoint",
                             ONCE).awaitTermination()
    got = sv.read_first_votes(spark, f"{scratch}/log")
    want = recounts.first_vote_per_voter(spark, scratch)
    cols = want.columns
    assert normalized(tuple(r[c] for c in cols) for r in got.collect()) == normalized(tuple(r) for r in want.collect())
    assert {r.id: r.log_offset for r in got.collect()}["v1"] == 0


def test_a_voter_is_emitted_once_and_again_only_to_correct_it(spark, scratch):
    topic = f"{scratch}/topic"
    os.makedirs(topic)

    def deliver(name, *records):
        # Made-up votes: (offset, minute of arrival, voter).
        rows = [{"log_partition": 0, "log_offset": offset, "msg_timestamp": datetime(2026, 11, 3, 12, minute, tzinfo=timezone.utc),
                 "value": json.dumps({"id": voter, "voted_to": "c1"}).encode()} for offset, minute, voter in records]
        pq.write_table(pa.Table.from_pylist(rows), f"{topic}/{name}.parquet")
        sv.start_first_votes(landed_topic_stream(spark, topic), f"{scratch}/log", f"{scratch}/checkpoint", ONCE).awaitTermination()
        return sorted((r.id, r.log_offset) for r in read_log(spark, f"{scratch}/log").collect())

    assert deliver("a", (1, 10, "v1"), (2, 11, "v1"), (3, 11, "")) == [("v1", 1)]
    assert deliver("b", (4, 12, "v1"), (5, 12, "v2")) == [("v1", 1), ("v2", 5)]
    assert deliver("c", (1, 10, "v1"), (5, 12, "v2")) == [("v1", 1), ("v2", 5)]  # copies landed again
    assert deliver("d", (0, 9, "v1")) == [("v1", 0), ("v1", 1), ("v2", 5)]  # an earlier record, late
    assert {r.id: r.log_offset for r in sv.read_first_votes(spark, f"{scratch}/log").collect()} == {"v1": 0, "v2": 5}


def test_readers_skip_a_version_that_is_still_being_written(spark, scratch):
    write_version(spark.range(3), f"{scratch}/table", 7)
    os.makedirs(f"{scratch}/table/version=000000000008/_temporary")
    assert read_latest(spark, f"{scratch}/table").count() == 3


def test_a_batch_with_more_keys_than_offsets_fails(spark):
    batch = spark.createDataFrame([("female", 1), ("male", 2), ("other", 3)], "gender string, total_votes long")
    offsets = [r.log_offset for r in tl.changelog_rows(batch, 2, "votes_by_gender", stride=3).collect()]
    assert offsets == [6, 7, 8]
    with pytest.raises(Exception, match="more than 2 keys"):
        tl.changelog_rows(batch, 2, "votes_by_gender", stride=2).collect()


def test_unmatched_alerts_are_written_once_across_restarts(spark, scratch):
    topic = _deliveries(scratch)
    roster = spark.read.parquet(f"{scratch}/candidate_roster.parquet")
    for delivery in (1, 2, 3, 4):
        se.write_delivery(topic, delivery)
        sv.start_unmatched_alerts(landed_topic_stream(spark, topic), roster, f"{scratch}/alerts",
                                  f"{scratch}/checkpoint", ONCE).awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    assert sorted((r.log_offset, r.voted_to) for r in alerts.collect()) == [(5, "c9"), (6, None)]


def test_complete_snapshot_equals_batch_after_every_delivery(spark, scratch):
    topic = _deliveries(scratch)
    roster = spark.read.parquet(f"{scratch}/candidate_roster.parquet")
    seen = set()
    for delivery in (1, 2, 3, 4):
        se.write_delivery(topic, delivery)
        seen.add(delivery)
        sv.start_complete_snapshot(landed_topic_stream(spark, topic), roster, f"{scratch}/table",
                                   f"{scratch}/checkpoint", ONCE).awaitTermination()
        table = {r.candidate_id: r.total_votes for r in read_latest(spark, f"{scratch}/table").collect()}
        assert sum(table.values()) == len(se.message_rows(seen))
    assert table == {"c1": 2, "c2": 2, "c3": 1, None: 2}


def test_live_results_and_latest_totals_match_batch(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    roster = spark.read.parquet(f"{folder}/candidate_roster.parquet")
    feed = spark.read.parquet(f"{folder}/tally_feed.parquet")
    topic = f"{scratch}/tally_feed"
    os.makedirs(topic)
    ordered = pq.read_table(f"{folder}/tally_feed.parquet").sort_by([("topic", "ascending"), ("log_offset", "ascending")])
    third = (ordered.num_rows + 2) // 3
    # Three deliveries in publish order, the middle one landed again later.
    chunks = [ordered.slice(i * third, third) for i in range(3)]
    for n, chunk in enumerate(chunks + [chunks[1]]):
        pq.write_table(chunk, f"{topic}/part-{n}.parquet")
        live.start_live_results(spark, landed_topic_stream(spark, topic), roster, f"{scratch}/live",
                                f"{scratch}/cp-live", ONCE).awaitTermination()
        live.start_latest_totals(spark, landed_topic_stream(spark, topic), f"{scratch}/latest",
                                 f"{scratch}/cp-latest", ONCE).awaitTermination()
    want_live = results.live_results_snapshot(spark, folder)
    got_live = read_latest(spark, f"{scratch}/live/results")
    assert normalized(tuple(r[c] for c in want_live.columns) for r in got_live.collect()) == normalized(
        tuple(r) for r in want_live.collect())
    want_latest = res.merged_latest_totals(decode_tally_feed(feed)).select("topic", "candidate_id", "gender", "total_votes", "seq")
    got_latest = read_latest(spark, f"{scratch}/latest")
    assert normalized(tuple(r[c] for c in want_latest.columns) for r in got_latest.collect()) == normalized(
        tuple(r) for r in want_latest.collect())


def test_tallies_reach_the_live_results_through_broker_messages(spark, scratch):
    topic = _deliveries(scratch)
    roster = spark.read.parquet(f"{scratch}/candidate_roster.parquet")
    name = "votes_per_candidate"

    def publish(batch, batch_id):
        # Stands in for a broker: three partitions by key, each with its own offsets.
        sent = tl.broker_changes(batch, batch_id, name).withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(3)).cast("int"))
        sent = sent.withColumn("offset", F.lit(batch_id).cast("long")).withColumn("timestamp", F.current_timestamp())
        sent.write.mode("append").parquet(f"{scratch}/broker")

    for delivery in (1, 2, 3, 4):
        se.write_delivery(topic, delivery)
        tl.start_tally(landed_topic_stream(spark, topic), roster, name, None, f"{scratch}/cp-tally", ONCE, publish=publish).awaitTermination()
    live.start_live_results(spark, broker_records(landed_topic_stream(spark, f"{scratch}/broker")), roster, f"{scratch}/live",
                            f"{scratch}/cp-live", ONCE).awaitTermination()
    totals = {r.candidate_id: r.total_votes for r in read_latest(spark, f"{scratch}/live/results").collect()}
    assert {c: n for c, n in totals.items() if n} == {"c1": 2, "c2": 2, "c3": 1}


def test_tally_job_stops_all_queries_when_one_fails(spark, scratch):
    topic = _deliveries(scratch)
    se.write_delivery(topic, 1)
    roster = spark.read.parquet(f"{scratch}/candidate_roster.parquet")
    job = tl.start_tally_job(landed_topic_stream(spark, topic), roster, f"{scratch}/changelog",
                             f"{scratch}/checkpoints", {"processingTime": "1 second"})
    try:
        # A made-up failure: one tally's changelog folder is a file.
        bad = tl.start_tally(landed_topic_stream(spark, topic), roster, "votes_by_gender", "/dev/null/nowhere",
                             f"{scratch}/cp-bad", {"processingTime": "1 second"})
        with pytest.raises(Exception):
            tl.await_all([job, bad])
        assert not job.isActive
    finally:
        for q in spark.streams.active:
            q.stop()


def test_stream_tallies_equal_batch_tallies(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    roster = tallies.checked_roster(spark, folder)
    tl.await_all([tl.start_tally_job(landed_topic_stream(spark, folder, "vote_messages.parquet"), roster,
                                     f"{scratch}/changelog", f"{scratch}/checkpoints", ONCE)])
    feed = decode_tally_feed(tl.read_changelog(spark, f"{scratch}/changelog"))
    got = {(r.candidate_id, r.total_votes) for r in res.latest_candidate_totals(feed).collect()}
    want = {(r.candidate_id, r.total_votes) for r in tallies.votes_per_candidate(spark, folder).collect()}
    assert got == want


def test_all_tallies_from_one_stream_equal_batch_after_restarts(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    roster = tallies.checked_roster(spark, folder)
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    landed = pq.read_table(f"{folder}/vote_messages.parquet")
    third = (landed.num_rows + 2) // 3
    parts = [landed.slice(at * third, third) for at in range(3)]
    # The first delivery lands again at the end; the job is stopped and started between all of them.
    for nth, part in enumerate([*parts, parts[0]]):
        pq.write_table(part, f"{topic}/part-{nth}.parquet")
        job = tl.start_tally_job(landed_topic_stream(spark, topic), roster, f"{scratch}/changelog", f"{scratch}/checkpoint", ONCE)
        job.awaitTermination()
        state = {part["operatorName"]: part["numRowsTotal"] for part in job.lastProgress["stateOperators"]}
    # One range of offsets per topic partition, and one store for the counters of all tallies.
    assert len(state) == 2 and state["applyInPandasWithState"] == len(set(landed["log_partition"].to_pylist()))
    feed = res.merged_latest_totals(decode_tally_feed(tl.read_changelog(spark, f"{scratch}/changelog")))
    got = {(r.topic, r.candidate_id, r.gender, r.total_votes) for r in feed.collect()}
    want = {("votes_per_candidate", r.candidate_id, None, r.total_votes) for r in tallies.votes_per_candidate(spark, folder).collect()}
    want |= {("votes_per_candidates_by_gender", r.candidate_id, r.gender, r.total_votes)
             for r in tallies.votes_per_candidate_by_gender(spark, folder).collect()}
    want |= {("votes_by_gender", None, r.gender, r.total_votes) for r in tallies.votes_by_gender(spark, folder).collect()}
    assert got == want


def test_offset_ranges_cover_what_was_seen():
    rng, seen, ranges = random.Random(5), set(), (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for _ in range(60):
        new = {rng.randrange(120) for _ in range(rng.randint(0, 6))}
        offsets = np.array(sorted(new), np.int64)
        assert is_covered(*ranges, offsets).tolist() == [offset in seen for offset in offsets.tolist()]
        ranges = merge_ranges(np.append(ranges[0], offsets), np.append(ranges[1], offsets))
        seen |= new
        assert {at for low, high in zip(*ranges) for at in range(low, high + 1)} == seen
        assert all(low > high + 1 for high, low in zip(ranges[1], ranges[0][1:]))


def test_times_and_nulls_pass_the_removal_of_copies(spark, scratch):
    os.makedirs(f"{scratch}/topic")
    # Made-up records, one of them with a time far ahead.
    times = [datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc), None, datetime(2026, 11, 3, 12, 0, 1, tzinfo=timezone.utc)]
    rows = [{"log_partition": 0, "log_offset": 250_000 * at, "vote_timestamp": time, "age": None if at == 1 else at} for at, time in enumerate(times)]
    schema = pa.schema([("log_partition", pa.int32()), ("log_offset", pa.int64()), ("vote_timestamp", pa.timestamp("us", tz="UTC")), ("age", pa.int32())])
    pq.write_table(pa.Table.from_pylist(rows * 2, schema), f"{scratch}/topic/a.parquet")
    query = without_copies(landed_topic_stream(spark, f"{scratch}/topic")).writeStream.format("parquet").option("path", f"{scratch}/out")
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(**ONCE).start().awaitTermination()
    found = spark.read.parquet(f"{scratch}/out").withColumn("vote_timestamp", F.date_format("vote_timestamp", "yyyy-MM-dd HH:mm:ss"))
    assert sorted(map(tuple, found.collect())) == [
        (0, 0, "9999-12-31 23:59:59", 0), (0, 250_000, None, None), (0, 500_000, "2026-11-03 12:00:01", 2)]


def test_vote_rate_emits_closed_minutes_and_drops_late_votes(spark, scratch):
    topic = _deliveries(scratch)
    for delivery in (1, 2, 3, 4):
        se.write_delivery(topic, delivery)
        sv.start_vote_rate_by_minute(landed_topic_stream(spark, topic), f"{scratch}/rates", f"{scratch}/checkpoint",
                                     ONCE).awaitTermination()
    rows = sorted((r.minute.strftime("%H:%M"), r.total_votes) for r in spark.read.parquet(f"{scratch}/rates").collect())
    # 10:00 closes once a 10:10 vote moves event time on; the 09:00 vote
    # arrives after that and is dropped; 10:10 is still open.
    assert rows == [("10:00", 3)]
