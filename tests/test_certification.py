"""Certification jobs against SQL, and a repaired changelog read again."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import differences, duckdb_over, normalized
from pollwise.operators import joins
from pollwise.operators.canvass import certified_result, double_voters
from pollwise.operators.decode import decode_votes
from pollwise.operators.offsets import offset_ranges
from pollwise.operators.recovery import recover_votes
from pollwise.operators.roll import electoral_roll, persons
from pollwise.plans import certification as jobs
from pollwise.plans.registration import registration_clusters
from pollwise.session import written_once

CHECKED = {
    "check_vote_log": jobs.OFFSET_RANGES_SQL,
    "canvass_votes": jobs.CANVASSED_VOTES_SQL,
    "correct_published_totals": jobs.CORRECTED_TOTALS_SQL,
    "votes_with_altered_details": jobs.ALTERED_VOTES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_equals_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert differences(getattr(jobs, name)(spark, folder), duckdb_over(folder), CHECKED[name]) == []


def test_corrected_changelog_agrees_with_the_recount(spark, data_root, scratch):
    for name in ("candidate_roster", "vote_messages"):
        shutil.copy(f"{data_root}/odd/{name}.parquet", f"{scratch}/{name}.parquet")
    os.makedirs(f"{scratch}/tally_feed.parquet")
    shutil.copy(f"{data_root}/odd/tally_feed.parquet", f"{scratch}/tally_feed.parquet/landed.parquet")
    columns = ["topic", "log_partition", "log_offset", "msg_timestamp", "value"]
    found = jobs.publish_corrections(spark, scratch, f"{scratch}/corrections")
    assert found.count() > 0
    # The corrections land behind the messages they put right.
    spark.read.parquet(f"{scratch}/corrections").select(columns).write.mode("append").parquet(f"{scratch}/tally_feed.parquet")
    assert jobs.publish_corrections(spark, scratch, f"{scratch}/more").count() == 0
    assert spark.read.parquet(f"{scratch}/more").count() == 0


def test_canvass_writes_result_and_rejected_records(spark, data_root, scratch, monkeypatch):
    # With so low a bound every voter is heavy, so both ways of the join have run.
    monkeypatch.setattr(joins, "MOST_HEAVY", 10**9)
    folder = f"{data_root}/sf0.001"
    jobs.write_canvass(spark, folder, scratch)
    rulings = spark.read.parquet(f"{scratch}/rulings")
    assert differences(rulings, duckdb_over(folder), jobs.CANVASSED_VOTES_SQL) == []
    counted = rulings.where("ruling = 'counted'").count()
    assert spark.read.parquet(f"{scratch}/rejected").count() == rulings.count() - counted
    result = spark.read.parquet(f"{scratch}/result").collect()
    assert len(result) == 6 and sum(row.total_votes for row in result) == counted
    roster = spark.read.parquet(f"{folder}/candidate_roster.parquet")
    assert certified_result(rulings.limit(0), roster).where("total_votes = 0").count() == 6


def test_double_voters_equal_plain_counting(spark, data_root):
    folder = f"{data_root}/odd"
    cluster = {row.id: row.cluster_id for row in registration_clusters(spark, folder).collect()}
    records = {}
    for row in jobs.vote_records(spark, folder, ["id"]).collect():
        records.setdefault(row.id, []).append(row.msg_timestamp)
    voted = [i for i in records if i in cluster]
    mates = {i: sum(cluster[i] == cluster[j] for j in voted) for i in voted}
    want = [(i, cluster[i], mates[i], len(records[i]), min(records[i])) for i in voted if mates[i] > 1]
    assert normalized(map(tuple, jobs.double_voters(spark, folder).collect())) == normalized(want)


def test_double_voters_need_two_ids_that_voted(spark):
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")], "id string, cluster_id string")
    votes = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("d", 4), ("d", 5), ("", 6), (None, 7), ("x", 8)], "id string, msg_timestamp int")
    assert sorted(map(tuple, double_voters(clusters, votes).collect())) == [("a", "a", 2, 2, 1), ("b", "a", 2, 1, 3)]


def test_double_voters_read_the_votes_once(spark):
    clusters = spark.createDataFrame([("a", "a"), ("b", "a")], "id string, cluster_id string")
    votes = spark.createDataFrame([("a", 1), ("b", 3)], "id string, msg_timestamp int")
    found = double_voters(clusters, votes)
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 2


def test_ranges_join_across_blocks(spark):
    offsets = [0, 1, 2, 3, 3, 7, 8, 9, 10, 15, 20, 21]
    log = spark.createDataFrame([(0, offset) for offset in offsets] + [(1, 5)], "log_partition int, log_offset long")
    for block in (1, 4, 1000):
        assert sorted(tuple(row) for row in offset_ranges(log, block).where("log_partition = 0").collect()) == [
            (0, 0, 3, None, 1), (0, 7, 10, 3, 0), (0, 15, 15, 4, 0), (0, 20, 21, 4, 0)]
    assert offset_ranges(log).where("log_partition = 1").first().missing_before is None


# Made-up messages, some of them damaged on purpose: (value, id and voted_to that can be read, candidate).
DAMAGED = [
    (b'{"id":"v1","voted_to":" C1\\n"}', "v1", " C1\n", "c1"),
    (b'[{"id":"v2","voted_to":"c2"}]', "v2", "c2", "c2"),
    (b'{"id":"v3","nested":{"voted_to":"c1"},"age":4,"voted_to":"c2","city":"Sp', "v3", "c2", "c2"),
    (b'{"id":"v4","voted_to":"c', "v4", None, None),
    (b'{"id":"v5","nested":{"voted_to":"c1"', "v5", None, None),
    (b'{"id":"v6","voted_to":"both"}', "v6", "both", None),
    (b'[{"id":"v7","voted_to":"c1"},{}]', None, None, None),
    (b'{"id":"v8","voted_to":"c1"} more', None, None, None),
    (b"\xff\xfe", None, None, None), (None, None, None, None), (b"[]", None, None, None), (b"", None, None, None), (b"{", None, None, None),
    (b'{"id":"v9"}', "v9", None, None),
    (b'{"id"', None, None, None),
]


def test_rejected_votes_are_restored_as_far_as_they_can_be_read(spark):
    roster = spark.createDataFrame([("c1",), ("c2",), ("Both",), ("BOTH",)], "candidate_id string")
    rows = [(0, at, row[0]) for at, row in enumerate(DAMAGED)] + [(1, 0, b'{"id":"v0","voted_to":"c1"}'), (0, 0, DAMAGED[0][0])]
    raw = spark.createDataFrame(rows, "log_partition int, log_offset long, value binary")
    found = recover_votes(raw, roster).orderBy("log_offset").collect()
    assert [(row.log_offset, row.id, row.voted_to, row.candidate_id) for row in found] == [(at, *row[1:]) for at, row in enumerate(DAMAGED)]


def test_a_second_run_sends_no_vote_again(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    found = jobs.send_recovered_votes(spark, folder, scratch)
    restored = found.where("candidate_id is not null").count()
    assert 0 < restored < found.count()
    jobs.send_recovered_votes(spark, folder, scratch)
    sent = spark.read.parquet(f"{scratch}/votes")
    assert sent.count() == restored
    again = decode_votes(sent, ["voted_to"], []).join(spark.read.parquet(f"{folder}/candidate_roster.parquet"), F.col("voted_to") == F.col("candidate_id"))
    assert again.count() == restored


def test_roll_has_the_fullest_line_of_each_person(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    lines = [row.asDict() for row in spark.read.parquet(f"{folder}/voter_registry.parquet").collect()]
    cluster = {row.id: row.cluster_id for row in registration_clusters(spark, folder).collect()}
    best, ids = {}, {}
    for line in lines:
        clean = {name: (text or "").strip(" \t\r\n") or None for name, text in line.items() if name != "id"}
        clean["gender"] = clean["gender"] and clean["gender"].lower()
        digits = clean["age"] and clean["age"].isascii() and clean["age"].isdigit() and int(clean["age"]) < 2**31
        clean["age"] = clean["age"] if digits else None
        order = (sum(text is None for text in clean.values()), *[(text is not None, text or "") for text in [line["id"], *clean.values()]])
        person = cluster.get(line["id"], line["id"])
        ids.setdefault(person, set()).add(line["id"])
        best[person] = min(best.get(person, (order, clean)), (order, clean), key=lambda found: found[0])
    want = [(person, len(ids[person]), *[text and int(text) if name == "age" else text for name, text in clean.items()])
            for person, (_, clean) in best.items()]
    roll = jobs.build_electoral_roll(spark, folder)
    assert roll.columns[2:] == jobs.VOTER_FIELDS[1:]
    assert normalized(map(tuple, roll.collect())) == normalized(want)


def test_roll_reads_the_people_once(spark):
    # Made-up registry lines: "a" and "b" are one person, who has the fuller line under "b".
    lines = spark.createDataFrame([("a", "Ann", None), ("b", "Ann", "Rome"), ("b", "Ann", "Rome"), ("c", "Bo", None)], "id string, firstName string, city string")
    lines = lines.select("id", *[F.col(name) if name in lines.columns else F.lit(None).cast("string").alias(name) for name in jobs.VOTER_FIELDS[1:]])
    clusters = spark.createDataFrame([("a", "a", 2), ("b", "a", 2)], "id string, cluster_id string, cluster_size long")
    roll = electoral_roll(lines, written_once(persons(lines, clusters), "persons"))
    assert roll._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert sorted((row.id, row.merged_ids, row.firstName, row.city) for row in roll.collect()) == [("a", 2, "Ann", "Rome"), ("c", 1, "Bo", None)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_published_areas_are_safe_and_as_small_as_can_be(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    candidates = [row.candidate_id for row in spark.read.parquet(f"{folder}/candidate_roster.parquet").collect()]
    rest = [row for row in jobs.vote_records(spark, folder, ["id", "state", "city", "voted_to"]).collect() if row.voted_to in candidates]
    want = {}
    for place in (lambda row: (row.state, row.city) if row.state and row.city else None,
                  lambda row: (row.state, None) if row.state else None, lambda row: (None, None)):
        groups = {}
        for row in rest:
            groups.setdefault(place(row), []).append(row)
        safe = {key for key, rows in groups.items() if key and len({row.id for row in rows} - {None, ""}) >= 10 and len({row.voted_to for row in rows}) > 1}
        for key in safe:
            want |= {(*key, candidate): sum(row.voted_to == candidate for row in groups[key]) for candidate in candidates}
        rest = [row for row in rest if place(row) not in safe]
    found = jobs.publish_area_results(spark, folder).collect()
    assert len(found) == len(want) and {(row.state, row.city, row.candidate_id): row.total_votes for row in found} == want
