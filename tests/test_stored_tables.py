"""Tables that streams maintain: address history, versions with readers, and a rehearsal stopped on the way."""

import itertools
import os

import pyarrow.parquet as pq
import pytest

from oracle import differences, duckdb_over
from pollwise.plans import registration, streams
from pollwise.streaming import tallies as tl
from pollwise.streaming.addresses import read_address_history, start_address_history
from pollwise.streaming.sources import landed_topic_stream
from pollwise.streaming.tables import VersionWriter, borrowed_latest, read_latest, read_version

ONCE = {"availableNow": True}


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 0, 1)], ids=["in order, one twice", "latest first"])
def test_address_history_is_the_same_in_any_batches(spark, data_root, scratch, order):
    folder, topic = f"{data_root}/odd", f"{scratch}/pages"
    os.makedirs(topic)
    pages = pq.read_table(f"{folder}/profile_pages.parquet").sort_by("fetched_at")
    third = (pages.num_rows + 2) // 3
    for nth, part in enumerate(order):
        pq.write_table(pages.slice(part * third, third), f"{topic}/part-{nth}.parquet")
        start_address_history(landed_topic_stream(spark, topic), f"{scratch}/table", f"{scratch}/checkpoint", ONCE).awaitTermination()
    assert differences(read_address_history(spark, f"{scratch}/table"), duckdb_over(folder), registration.VOTER_ADDRESS_HISTORY_SQL) == []


def test_old_versions_go_but_not_while_they_are_read(spark, scratch):
    root = f"{scratch}/table"
    versions = lambda: sorted(int(name[8:]) for name in os.listdir(root) if name.startswith("version="))
    earlier = VersionWriter(spark, root)
    earlier.write(spark.range(1), 0)
    table = VersionWriter(spark, root)
    for version in range(1, 6):
        table.write(spark.range(version), version)
    # Version 0 is from another run of the writer, which alone may remove it.
    assert versions() == [0, 3, 4, 5]
    with borrowed_latest(spark, root) as slow:
        for version in range(6, 12):
            table.write(spark.range(version), version)
        assert versions() == [0, 5, 9, 10, 11]
        assert slow.count() == 5
    table.write(spark.range(12), 12)
    assert versions() == [0, 10, 11, 12]
    assert read_latest(spark, root).count() == 12 and read_version(spark, root, 11).count() == 11


def test_live_results_keep_few_versions(spark, scratch, data_root):
    roster = spark.read.parquet(f"{data_root}/sf0.001/candidate_roster.parquet")
    feed = pq.read_table(f"{data_root}/sf0.001/tally_feed.parquet")
    os.makedirs(f"{scratch}/topic")
    for nth in range(6):
        pq.write_table(feed.slice(nth * 5, 5), f"{scratch}/topic/part-{nth}.parquet")
    streams.live.start_live_results(spark, landed_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1), roster,
                                    f"{scratch}/live", f"{scratch}/checkpoint", ONCE).awaitTermination()
    for table in ("snapshot", "results"):
        assert len([name for name in os.listdir(f"{scratch}/live/{table}") if name.startswith("version=")]) == 3


def test_rehearsal_goes_on_after_a_stop(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.001"
    voters, roster = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("voter_registry", "candidate_roster"))
    voters = voters.repartition(5)
    batches = itertools.count()

    def failing(batch, batch_id, write=tl.changelog_writer(f"{scratch}/changelog", "votes_by_gender")):
        # Made-up failure in the third micro-batch, after its other topics were published.
        if next(batches) == 2:
            raise RuntimeError("stopped on purpose")
        write(batch, batch_id)

    publishers = {topic: tl.changelog_writer(f"{scratch}/changelog", topic) for topic in tl.TOPICS} | {"votes_by_gender": failing}
    start = tl.start_tally_job
    monkeypatch.setattr(tl, "start_tally_job", lambda *args, **options: start(*args, **options, publishers=publishers))
    with pytest.raises(Exception, match="stopped on purpose"):
        streams.run_rehearsal(spark, voters, roster, scratch, max_files=1)
    found = streams.run_rehearsal(spark, voters, roster, scratch, max_files=1).collect()
    votes = registration.assign_vote_choices(spark, folder).groupBy("voted_to").pivot("gender", ["male", "female"]).count()
    want = {row.voted_to: (row.male or 0, row.female or 0) for row in votes.collect()}
    assert {row.candidate_id: (row.male_votes, row.female_votes) for row in found} == want
    assert sum(row.total_votes for row in found) == voters.count()
    leaders = [row.total_votes for row in found if row.is_leader]
    assert leaders == [max(row.total_votes for row in found)]
