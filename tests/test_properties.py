"""Properties of the operators: totals add up, scans agree with a brute-force
ordering, results do not depend on partitioning."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pollwise.functions.hashing import seeded_hash
from pollwise.operators import clusters
from pollwise.operators import results as res
from pollwise.operators.changelog import previous_in_key, running_leader, segment_width
from pollwise.operators.clusters import registration_clusters
from pollwise.plans import recounts, registration, results, tallies


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_tallies_sum_to_record_count(spark, folder):
    records = tallies.decode_votes(spark, folder).count()
    for job in (tallies.votes_per_candidate, tallies.votes_per_candidate_by_gender, tallies.votes_by_gender,
                tallies.votes_by_location):
        assert job(spark, folder).agg(F.sum("total_votes")).first()[0] == records


def test_gender_split_sums_to_candidate_totals(spark, folder):
    per = {r.candidate_id: r.total_votes for r in tallies.votes_per_candidate(spark, folder).collect()}
    split = tallies.votes_per_candidate_by_gender(spark, folder).groupBy("candidate_id").agg(F.sum("total_votes").alias("t"))
    assert {r.candidate_id: r.t for r in split.collect()} == per


def _random_changelog(spark, n, seed):
    rnd = random.Random(seed)
    totals = {c: 0 for c in "abcde"}
    rows = []
    for seq in range(n):
        c = rnd.choice("abcde")
        totals[c] += rnd.choice([0, 0, 1, 2])  # zero steps make replays and ties
        rows.append((seq, c, totals[c]))
    return spark.createDataFrame(rows, "seq long, candidate_id string, total_votes long"), rows


def _brute_leader(rows):
    best, leader, out = None, None, []
    for seq, c, t in rows:
        prev = leader
        if best is None or t > best:
            best, leader = t, c
        out.append((seq, leader, best, prev))
    return out


@pytest.mark.parametrize("segment", [1, 3, 7, 1000])
def test_segmented_running_leader_matches_brute_force(spark, segment):
    df, rows = _random_changelog(spark, 120, segment)
    got = running_leader(df, segment_size=segment).orderBy("seq").collect()
    assert [(r.seq, r.leader_id, r.leader_votes, r.previous_leader_id) for r in got] == _brute_leader(rows)


@pytest.mark.parametrize("segment", [1, 4, 1000])
def test_segmented_previous_record_matches_window(spark, segment):
    df, _ = _random_changelog(spark, 150, 11)
    keyed = df.withColumn("gender", F.when(F.col("seq") % 3 == 0, F.lit(None)).otherwise(F.lit("x")))
    got = previous_in_key(keyed, ["candidate_id", "gender"], ["total_votes"], segment_size=segment)
    w = Window.partitionBy("candidate_id", "gender").orderBy("seq")
    want = keyed.select("seq", F.lag("seq").over(w).alias("p"), F.lag("total_votes").over(w).alias("pt"))
    assert sorted((r.seq, r.previous_seq, r.previous_total_votes) for r in got.collect()) == sorted(
        tuple(r) for r in want.collect())


def test_last_running_leader_is_current_leader(spark, folder):
    led = results.running_leader(spark, folder).orderBy(F.desc("seq")).first()
    top = results.current_leader(spark, folder).first()
    assert (led.leader_id, led.leader_votes) == (top.candidate_id, top.total_votes)


def test_compaction_equals_latest_of_any_split(spark, folder):
    feed = results.decode_tally_feed(spark, folder)
    whole = {(r.candidate_id, r.total_votes) for r in res.latest_candidate_totals(feed).collect()}
    halves = feed.where(F.col("seq") % 2 == 0).unionByName(feed.where(F.col("seq") % 2 == 1))
    assert {(r.candidate_id, r.total_votes) for r in res.latest_candidate_totals(halves).collect()} == whole


def test_choices_do_not_depend_on_partitioning(spark, folder):
    a = registration.assign_vote_choices(spark, folder).select("id", "voted_to")
    b = a.repartition(13, "voted_to").select("id", "voted_to")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_seeded_hash_is_fifteen_hex_digits_of_md5(spark):
    import hashlib

    got = spark.range(1).select(seeded_hash(F.lit("abc"), 22).alias("h")).first().h
    assert got == int(hashlib.md5(b"22:abc").hexdigest()[:15], 16)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


def test_clusters_match_union_find(spark):
    # Made-up registry lines: a chain linked alternately by postcode and by
    # photo, a NULL postcode that must not link, and a lone person.
    cols = "id string, firstName string, lastName string, postal_code string, voter_photo_url string"
    lines = [
        ("i5", "Ann", "Lee", "00501", "p1"), ("i3", "Ann", "Lee", "00501", "p2"),
        ("i9", "Ann", "Lee", "99999", "p2"), ("i1", "Ann", "Lee", "88888", "p2"),
        ("i7", "Bo", "Kim", None, "p7"), ("i8", "Bo", "Kim", None, "p8"),
        ("i2", "Cy", "Ng", "12345", "p9"), ("i4", "Cy", "Ng", "12345", None),
        ("i6", "Di", "Ox", "11111", "p6"),
    ]
    df = spark.createDataFrame(lines, cols)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in registration_clusters(df).collect()}
    pairs = []
    for i, a in enumerate(lines):
        for b in lines[i + 1:]:
            if a[0] != b[0] and a[1] == b[1] and a[2] == b[2] and (
                (a[3] is not None and a[3] == b[3]) or (a[4] is not None and a[4] == b[4])):
                pairs.append((a[0], b[0]))
    assert got == _union_find(pairs)


def test_names_that_run_together_alike_link_nothing(spark):
    # Made-up registry lines whose texts are the same once they are joined.
    cols = "id string, firstName string, lastName string, postal_code string, voter_photo_url string"
    lines = [("i1", "Ann", "aLee", "10", None), ("i2", "Anna", "Lee", "10", None), ("i3", "Ann", "aLee1", "0", None), ("i4", "", "AnnaLee", "10", "")]
    assert registration_clusters(spark.createDataFrame(lines, cols)).count() == 0


def test_people_who_share_a_photo_need_no_rounds(spark, monkeypatch):
    # Made-up registry lines: 40 ids with one name and photo, two of which also share a postcode with another id.
    cols = "id string, firstName string, lastName string, postal_code string, voter_photo_url string"
    lines = [(f"i{n:02}", "Ann", "Lee", f"z{n}", "p1") for n in range(10, 50)] + [("i01", "Ann", "Lee", "z10", "p2"), ("i60", "Ann", "Lee", "z49", None)]
    edges = []
    monkeypatch.setattr(clusters, "connected_components", lambda found, plain=clusters.connected_components: edges.append(found.count()) or plain(found))
    found = registration_clusters(spark.createDataFrame(lines, cols)).collect()
    assert sorted(row.id for row in found) == sorted(line[0] for line in lines)
    assert {(row.cluster_id, row.cluster_size) for row in found} == {("i01", 42)}
    assert edges == [2]


def test_enrichment_is_a_broadcast_join_without_python(spark, folder):
    plan = tallies.enrich_votes(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for job in (tallies.votes_per_candidate, results.running_leader, registration.turnout_by_state):
        text = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_registry_clusters_match_union_find(spark, folder):
    reg = spark.read.parquet(f"{folder}/voter_registry.parquet")
    lines = [tuple(r) for r in reg.select("id", "firstName", "lastName", "postal_code", "voter_photo_url").collect()]
    groups = {}
    for line in lines:
        if line[0] is None or line[1] is None or line[2] is None:
            continue
        if line[3] is not None:
            groups.setdefault(("z", line[1], line[2], line[3]), set()).add(line[0])
        if line[4] is not None:
            groups.setdefault(("p", line[1], line[2], line[4]), set()).add(line[0])
    pairs = [(a, b) for ids in groups.values() for a in ids for b in ids if a < b]
    got = {r.id: (r.cluster_id, r.cluster_size) for r in registration.registration_clusters(spark, folder).collect()}
    assert got == _union_find(pairs)


@pytest.mark.parametrize("seconds", [1, 3600, 10**9])
def test_segmented_address_history_matches_plain_windows(spark, folder, seconds):
    from pollwise.operators.registry import ADDRESS, address_periods, flatten_profiles

    pages = spark.read.parquet(f"{folder}/profile_pages.parquet")
    people = flatten_profiles(pages, keep=["fetched_at"]).where(F.col("id").isNotNull() & (F.col("id") != ""))
    records = people.select("id", *ADDRESS, "fetched_at", "page_id", "pos")
    got = address_periods(records, segment_seconds=seconds)
    w = Window.partitionBy("id").orderBy("fetched_at", "page_id", "pos")
    marked = records.withColumn("_n", F.row_number().over(w)).withColumn(
        "_prev", F.struct(*[F.lag(c).over(w).alias(c) for c in ADDRESS]))
    starts = marked.where((F.col("_n") == 1) | ~F.struct(*[F.col(c) for c in ADDRESS]).eqNullSafe(F.col("_prev")))
    want = starts.select("id", *ADDRESS, F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(w).alias("valid_to"))
    assert sorted(map(str, got.drop("is_current").collect())) == sorted(map(str, want.collect()))


def test_scan_ranges_follow_the_records_not_the_gaps(spark):
    # Offsets as the running tallies publish them: a billion apart from batch to batch.
    records = spark.range(400).select((F.floor(F.col("id") / 4) * 1_000_000_000 + F.col("id") % 4).alias("seq"))
    assert records.select(F.floor(F.col("seq") / segment_width(records))).distinct().count() <= 2
    assert 4 <= records.select(F.floor(F.col("seq") / segment_width(records, rows=100))).distinct().count() <= 5
    assert segment_width(records.where("seq < 0")) == 1


def test_recount_writes_the_records_that_match_nobody(spark, folder, scratch):
    recounts.write_recount(spark, folder, scratch)
    want = recounts.unmatched_votes(spark, folder).agg(F.sum("total_votes")).first()[0]
    assert [r.unmatched_votes for r in spark.read.parquet(f"{scratch}/unmatched").collect()] == [want]


def test_approximate_results_stay_near_the_exact_ones(spark, folder):
    votes = tallies.decode_votes(spark, folder).where("id <> ''")
    exact = {r.voted_to: r.n for r in votes.groupBy("voted_to").agg(F.count_distinct("id").alias("n")).collect()}
    for row in recounts.approx_distinct_voters(spark, folder).collect():
        assert row.approx_voters == pytest.approx(exact.get(row.candidate_id, 0), rel=0.05)
    timed = tallies.decode_votes(spark, folder).where("vote_timestamp is not null")
    lags = sorted(r.lag for r in timed.select(((F.unix_micros("msg_timestamp") - F.unix_micros("vote_timestamp")) / 1e6).alias("lag")).collect())
    for row in recounts.approx_vote_lag_quantiles(spark, folder).collect():
        assert row.lag_seconds == pytest.approx(lags[math.ceil(row.quantile * len(lags)) - 1], rel=0.01)


@pytest.mark.parametrize("job", [results.lead_changes, results.regressing_totals, results.changelog_replays])
def test_ordered_scans_read_the_changelog_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
