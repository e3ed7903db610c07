"""Hand-worked expectations over the small election, in batch and as a
stream fed one delivery at a time."""

import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import small_election as se
from pollwise.operators import results as res
from pollwise.operators.changelog import PER_CANDIDATE, decode_tally_feed
from pollwise.plans import recounts, tallies
from pollwise.streaming import tallies as tl
from pollwise.streaming.sources import landed_topic_stream


@pytest.fixture(scope="module")
def election(tmp_path_factory):
    return se.write_tables(str(tmp_path_factory.mktemp("election")))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ages_decode_from_text_and_numbers(spark, election):
    decoded = tallies.decode_votes(spark, election).orderBy("log_offset")
    assert [r.age for r in decoded.collect()] == [34, 51, 29, 34, 22, 67, None]


def test_three_tallies(spark, election):
    assert rows(tallies.votes_per_candidate(spark, election), "candidate_id", "total_votes") == [
        ("c1", 2), ("c2", 2), ("c3", 1), (None, 2)]
    assert rows(tallies.votes_per_candidate_by_gender(spark, election), "candidate_id", "gender", "total_votes") == [
        ("c1", "male", 2), ("c2", "female", 2), ("c3", "other", 1), (None, "female", 1), (None, None, 1)]
    assert rows(tallies.votes_by_gender(spark, election), "gender", "total_votes") == [
        ("female", 3), ("male", 2), ("other", 1), (None, 1)]


def test_recount_tie_goes_to_earliest_latest_vote(spark, election):
    out = {r.candidate_id: (r.total_votes, r.is_leader) for r in recounts.recount_votes(spark, election).collect()}
    # c1 and c2 both have 2; c2's latest vote (10:00:04) is earlier than c1's (10:10:00).
    assert out == {"c3": (1, False), "c1": (2, False), "c2": (2, True), "c4": (0, False)}


def _deliver_all(spark, scratch):
    topic = f"{scratch}/vote_messages"
    os.makedirs(topic)
    roster = spark.read.parquet(f"{se.write_tables(scratch)}/candidate_roster.parquet")
    changelog, checkpoint = f"{scratch}/changelog", f"{scratch}/checkpoint"
    emitted = []
    seen = set()
    for delivery in (1, 2, 3, 4):
        se.write_delivery(topic, delivery)
        # Each delivery is a fresh start from the same checkpoint: a restart.
        query = tl.start_tally(landed_topic_stream(spark, topic), roster, PER_CANDIDATE, changelog, checkpoint,
                               {"availableNow": True})
        query.awaitTermination()
        published = tl.read_changelog(spark, changelog)
        new = published.where(~F.col("batch_id").isin(list(seen) or [-1]))
        seen |= {r.batch_id for r in published.select("batch_id").distinct().collect()}
        emitted.append(rows(decode_tally_feed(new), "candidate_id", "total_votes"))
    return emitted, changelog


def test_stream_emits_changed_totals_per_delivery_across_restarts(spark, scratch):
    emitted, _ = _deliver_all(spark, scratch)
    assert emitted == [
        [("c1", 1), ("c2", 1)],
        [("c2", 2)],
        [("c1", 2)],
        [("c3", 1), (None, 2)],
    ]


def test_results_over_published_changelog(spark, scratch):
    _, changelog_dir = _deliver_all(spark, scratch)
    feed = decode_tally_feed(tl.read_changelog(spark, changelog_dir))
    roster = spark.read.parquet(f"{scratch}/candidate_roster.parquet")
    led = res.leader_by_record(feed).orderBy("seq")
    assert [r.leader_id for r in led.collect()] == ["c1", "c1", "c2", "c2", "c2"]
    leader = res.current_leader(feed, roster).collect()
    assert [(r.candidate_id, r.candidate_name, r.party) for r in leader] == [("c2", "Mrs Bea Lund", "party1")]
    board = res.scoreboard(roster, res.latest_candidate_totals(feed)).orderBy("roster_pos")
    assert [(r.candidate_id, r.total_votes) for r in board.collect()] == [("c3", 1), ("c1", 2), ("c2", 2), ("c4", 0)]
    null_group = [json.loads(r.value) for r in tl.read_changelog(spark, changelog_dir).collect()
                  if json.loads(r.value).get("candidate_id") is None]
    assert null_group == [{"total_votes": 2}]


def test_gender_views(spark, scratch):
    _, changelog_dir = _deliver_all(spark, scratch)
    # Publish the two gender tallies too, then read the views.
    roster = spark.read.parquet(f"{scratch}/candidate_roster.parquet")
    topic = f"{scratch}/vote_messages"
    for name in ("votes_per_candidates_by_gender", "votes_by_gender"):
        query = tl.start_tally(landed_topic_stream(spark, topic), roster, name, changelog_dir,
                               f"{scratch}/checkpoint-{name}", {"availableNow": True})
        query.awaitTermination()
    feed = decode_tally_feed(tl.read_changelog(spark, changelog_dir))
    pivot = res.gender_pivot(roster, res.latest_candidate_gender_totals(feed)).orderBy("name_pos")
    assert [(r.candidate_id, r.male_votes, r.female_votes) for r in pivot.collect()] == [
        ("c3", 0, 0), ("c2", 0, 2), ("c4", 0, 0), ("c1", 2, 0)]
    share = {r.label: (r.total_votes, round(r.percent, 6)) for r in res.gender_totals(res.latest_gender_totals(feed)).collect()}
    assert share == {"male_votes": (2, 40.0), "female_votes": (3, 60.0)}


def test_replayed_batch_rewrites_the_same_output(spark, scratch):
    publish = tl.changelog_writer(f"{scratch}/changelog", PER_CANDIDATE)
    batch = spark.createDataFrame([("c1", "Mr Abe Stone", "party4", "u", 3)],
                                  "candidate_id string, candidate_name string, party string, photo_url string, total_votes long")
    publish(batch, 7)
    publish(batch, 7)
    assert tl.read_changelog(spark, f"{scratch}/changelog").count() == 1


def test_empty_changelog_has_no_leader_and_zero_totals(spark, election):
    roster = spark.read.parquet(f"{election}/candidate_roster.parquet")
    empty = decode_tally_feed(spark.createDataFrame(
        [], "topic string, log_partition int, log_offset long, msg_timestamp timestamp, value binary"))
    assert res.current_leader(empty, roster).count() == 0
    assert {r.total_votes for r in res.scoreboard(roster, res.latest_candidate_totals(empty)).collect()} == {0}
    assert [(r.label, r.total_votes, r.percent) for r in res.gender_totals(res.latest_gender_totals(empty)).collect()] == [
        ("male_votes", 0, None), ("female_votes", 0, None)]


def test_repeated_roster_id_is_rejected(spark, election, scratch):
    shutil.copy(f"{election}/vote_messages.parquet", f"{scratch}/vote_messages.parquet")
    doubled = se.ROSTER + [se.ROSTER[0]]
    pq.write_table(pa.Table.from_pylist([dict(zip(se.ROSTER_SCHEMA.names, r)) for r in doubled], se.ROSTER_SCHEMA),
                   f"{scratch}/candidate_roster.parquet")
    with pytest.raises(ValueError, match="appears more than once"):
        tallies.votes_per_candidate(spark, scratch)
