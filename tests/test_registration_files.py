"""Profile documents to registries and back through CSV files."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pollwise.operators import registry as rg
from pollwise.operators.decode import VOTER_FIELDS, decode_votes
from pollwise.plans import registration as plans
from pollwise.sources.files import csv_scan_inferred, csv_scan_strings, csv_sink, profile_documents, write_messages

# A made-up profile response: a numeric postcode, a leading-zero postcode, a
# field no job reads, non-ASCII text, and a quote and a comma in names.
PROFILE_DOC = {"results": [
    {"login": {"uuid": "u1"}, "name": {"title": "Ms", "first": "Zoë", "last": "Hart"}, "gender": "female",
     "dob": {"age": 34}, "location": {"city": "Salem", "state": "Oregon", "country": "United States",
                                      "postcode": 97301},
     "picture": {"large": "https://example.org/u1.jpg"}, "unread": True},
    {"login": {"uuid": "u2"}, "name": {"title": "Mr", "first": 'Al "Ace"', "last": "Roe, Jr"}, "gender": "male",
     "dob": {"age": 70}, "location": {"city": "Salem", "state": "Massachusetts", "country": "United States",
                                      "postcode": "01970"},
     "picture": {"large": "https://example.org/u2.jpg"}},
]}


@pytest.fixture
def people(spark, scratch):
    with open(f"{scratch}/page-1.json", "w", encoding="utf-8") as handle:
        json.dump(PROFILE_DOC, handle, ensure_ascii=True)
    with open(f"{scratch}/page-2.json", "w", encoding="utf-8") as handle:
        handle.write('{"results": [{"login": {"uuid": "cut')  # a cut-off response
    return rg.flatten_profiles(profile_documents(spark, f"{scratch}/page-*.json"))


def test_documents_flatten_to_people(people):
    rows = {r.id: r for r in people.collect()}
    assert set(rows) == {"u1", "u2"}
    assert rows["u1"].postal_code == "97301" and rows["u2"].postal_code == "01970"
    assert rows["u1"].firstName == "Zoë" and rows["u1"].age == 34
    assert [r.pos for r in people.orderBy("id").collect()] == [1, 2]


def test_candidates_file_round_trip(spark, people, scratch):
    labels = rg.party_labels(spark, 5)
    roster = rg.candidate_roster(people, labels)
    names = {r.candidate_id: r.candidate_name for r in roster.collect()}
    assert names == {"u1": "Ms Zoë Hart", "u2": 'Mr Al "Ace" Roe, Jr'}
    assert len({r.party for r in roster.collect()}) == 2
    csv_sink(roster, f"{scratch}/candidates")
    back = csv_scan_inferred(spark, f"{scratch}/candidates")
    assert {r.candidate_id: r.candidate_name for r in back.collect()} == names
    as_text = csv_scan_strings(spark, f"{scratch}/candidates")
    assert dict(as_text.dtypes)["candidate_age"] == "string"


def test_too_few_parties_fails(spark, people):
    with pytest.raises(ValueError, match="party labels"):
        rg.candidate_roster(people, rg.party_labels(spark, 1))


def test_repeated_candidate_fails(spark, people):
    with pytest.raises(ValueError, match="appears more than once"):
        rg.candidate_roster(people.unionByName(people), rg.party_labels(spark, 5))


def test_voters_file_keeps_leading_zeros_and_quotes(spark, people, scratch):
    registry = spark.createDataFrame(
        [("u2", "Mr", "Al", "Roe", "male", "69", "Boston", "Massachusetts", "United States", "02108", "x"),
         ("u9", "Dr", "Ed", "Poe", None, " 41", "Salem", "Oregon", "United States", "00501", None)],
        "id string, title string, firstName string, lastName string, gender string, age string, city string, "
        "state string, country string, postal_code string, voter_photo_url string")
    people = people.withColumn("fetched_at", F.current_timestamp())
    voters = rg.register_voters(registry, people)
    csv_sink(voters, f"{scratch}/voters")
    back = {r.id: r for r in csv_scan_strings(spark, f"{scratch}/voters").collect()}
    assert set(back) == {"u1", "u2", "u9"}
    assert back["u2"].postal_code == "01970" and back["u2"].firstName == 'Al "Ace"' and back["u2"].age == "70"
    assert back["u9"].postal_code == "00501" and back["u9"].age == " 41" and back["u9"].gender is None


def test_messages_land_in_topic_shape(spark, scratch):
    msgs = spark.createDataFrame([('{"id":"a"}',), ('{"id":"b"}',)], "value string")
    write_messages(msgs, f"{scratch}/topic")
    landed = spark.read.parquet(f"{scratch}/topic")
    assert sorted(r.value.decode() for r in landed.collect()) == ['{"id":"a"}', '{"id":"b"}']
    assert landed.where(F.col("msg_key").isNotNull()).count() == 0


def test_address_history_merge_closes_open_periods(spark):
    cols = "id string, city string, state string, postal_code string, fetched_at timestamp, page_id long, pos int"
    first = spark.createDataFrame([
        ("p1", "A", "S", "1", "2026-09-01 00:00:00", 1, 1),
        ("p1", "A", "S", "1", "2026-09-02 00:00:00", 2, 1),
        ("p1", "B", "S", "2", "2026-09-03 00:00:00", 3, 1),
    ], cols.replace("fetched_at timestamp", "fetched_at string")).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    history = rg.address_periods(first)
    later = spark.createDataFrame([("p1", "C", "S", None, "2026-09-09 00:00:00", 9, 1)],
                                  cols.replace("fetched_at timestamp", "fetched_at string")).withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))
    merged = rg.merge_address_history(history, first, later).orderBy("valid_from").collect()
    assert [(r.city, r.valid_to is None, r.is_current) for r in merged] == [
        ("A", False, False), ("B", False, False), ("C", True, True)]
    everything = rg.address_periods(first.unionByName(later)).orderBy("valid_from").collect()
    assert [tuple(r) for r in everything] == [tuple(r) for r in merged]


def test_merging_a_late_record_equals_one_pass_over_all(spark):
    # Made-up fetches: B arrives last but was fetched between two sightings of A.
    day = lambda n: datetime(2026, 9, n)
    schema = "id string, city string, state string, postal_code string, fetched_at timestamp, page_id long, pos int"
    rows = [("p1", "A", "S", None, day(1), 1, 1), ("p1", "A", "S", None, day(4), 4, 1), ("p2", "D", "S", None, day(1), 1, 2),
            ("p1", "B", "S", None, day(2), 2, 1)]
    want = sorted(map(tuple, rg.address_periods(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert len(want) == 4
    for late in range(4):
        old = spark.createDataFrame([row for n, row in enumerate(rows) if n != late], schema)
        new = spark.createDataFrame([rows[late]], schema)
        merged = rg.merge_address_history(rg.address_periods(old), old, new)
        assert sorted(map(tuple, merged.collect()), key=str) == want


def test_pages_parse_strictly_but_keep_repeated_members(spark):
    # Made-up pages: repeated members, kinds other than text, and text after the object.
    bodies = ['{"results": [{"gender": "x", "gender": "female", "login": {"uuid": true}, "location": {"city": {"a": 1}, "state": "[s]"}}], '
              '"info": 1, "info": 2}', '{"results": [{"gender": "x"}]} tail', '{"results": []},{"results": []}']
    pages = spark.createDataFrame([(n, 200, body) for n, body in enumerate(bodies)], "page_id long, http_status int, body string")
    rows = rg.flatten_profiles(pages).select("page_id", "gender", "id", "city", "state").collect()
    assert [tuple(r) for r in rows] == [(0, "female", None, None, "[s]")]
    assert {r.outcome: r.pages for r in rg.page_outcomes(pages).collect()} == {"ok": 1, "unparsed": 2}


def test_votes_decode_only_from_one_standard_json_object(spark):
    # Made-up messages; the bad ones differ from JSON by quotes, trailing text or a bare NaN.
    good = {'{"id": "f1", "gender": "female"}': ("f1", "female"), '{"id": "a", "gender": "x", "gender": "true"}': ("a", "true"),
            '{"id": "a", "gender": true}': ("a", None), '{"id": {"b": 1}, "gender": "{b"}': (None, "{b")}
    bad = ["{'id': 'a'}", '{"id": "a"} tail', '{"id": "a"}{"id": "b"}', '{"id": "a"},{"id": "b"}', '{"id": NaN}', '{"id": "a"}]']
    texts = [*good, *bad]
    raw = spark.createDataFrame([(n, text.encode()) for n, text in enumerate(texts)], "log_offset long, value binary")
    rows = decode_votes(raw, ["id", "gender"], ["log_offset"]).orderBy("log_offset").collect()
    assert [(r.id, r.gender) for r in rows] == [*good.values(), *[(None, None)] * len(bad)]


def test_a_malformed_record_spoils_only_itself(spark):
    # Made-up page: a good record, junk elements, a record whose login is not
    # an object, and a record with a fractional age.
    body = ('{"results": [{"login": {"uuid": "a"}, "name": {"first": "X"}}, "junk", null, 5, '
            '{"login": "x", "name": {"first": "Y"}, "dob": {"age": " 41"}}, '
            '{"login": {"uuid": "b"}, "dob": {"age": 33.5}, "location": {"postcode": 501}}]}')
    pages = spark.createDataFrame([(1, "voters", 1, None, 200, body), (2, "voters", 2, None, 503, None)],
                                  "page_id long, request_seed string, page_no int, fetched_at timestamp, "
                                  "http_status int, body string")
    rows = [(r.pos, r.id, r.firstName, r.age, r.postal_code) for r in rg.flatten_profiles(pages).orderBy("pos").collect()]
    assert rows == [(1, "a", "X", None, None), (2, None, None, None, None), (3, None, None, None, None),
                    (4, None, None, None, None), (5, None, "Y", 41, None), (6, "b", None, None, "501")]
    outcomes = {r.outcome: r.pages for r in rg.page_outcomes(pages).collect()}
    assert outcomes == {"ok": 1, "bad_status": 1}


def test_party_assignment_does_not_depend_on_partitioning(spark, people):
    labels = rg.party_labels(spark, 5)
    first = {r.candidate_id: r.party for r in rg.candidate_roster(people, labels).collect()}
    again = {r.candidate_id: r.party for r in rg.candidate_roster(people.repartition(7), labels.repartition(3)).collect()}
    assert first == again


def test_vote_events_published_from_files(spark, data_root, scratch):
    from pollwise.operators.decode import decode_votes
    from pollwise.plans.registration import assign_vote_choices, publish_vote_events_from_files

    folder = f"{data_root}/sf0.001"
    csv_sink(spark.read.parquet(f"{folder}/voter_registry.parquet"), f"{scratch}/voters")
    csv_sink(spark.read.parquet(f"{folder}/candidate_roster.parquet"), f"{scratch}/candidates")
    publish_vote_events_from_files(spark, f"{scratch}/voters", f"{scratch}/candidates", f"{scratch}/topic")
    landed = spark.read.parquet(f"{scratch}/topic")
    back = decode_votes(landed, ["id", "voted_to"], keep=[])
    want = assign_vote_choices(spark, folder).select(F.coalesce("id", F.lit("")).alias("id"), "voted_to")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_written_voters_file_reads_back_exactly(spark, data_root, scratch, scale):
    pages, registry = (spark.read.parquet(f"{data_root}/{scale}/{name}.parquet") for name in ("profile_pages", "voter_registry"))
    plans.write_voters_file(spark, f"{data_root}/{scale}", f"{scratch}/voters", f"{scratch}/pages")
    written = csv_scan_strings(spark, f"{scratch}/voters")
    want = rg.register_voters(registry, rg.voter_profiles(pages))
    # Ids on differing registry lines may keep any of them, so they are left out here.
    once = registry.groupBy("id").agg(F.count_distinct(F.struct(*registry.columns)).alias("n")).where("n > 1")
    rows = lambda df: sorted(map(tuple, df.join(once, "id", "left_anti").collect()), key=str)
    assert written.columns == want.columns and rows(written) == rows(want)
    assert sum(r.pages for r in spark.read.parquet(f"{scratch}/pages").collect()) == pages.count()


def test_ties_between_profile_records(spark):
    # Made-up profile records of three people: the latest fetch wins, then the larger page, then the later position.
    early, late = datetime(2026, 9, 1), datetime(2026, 9, 2)
    records = [("a", late, 1, 1, "wins"), ("a", early, 9, 9, "loses"), ("b", late, 2, 1, "wins"), ("b", late, 1, 9, "loses"),
               ("c", late, 3, 2, "wins"), ("c", late, 3, 1, "loses")]
    people = spark.createDataFrame(records, "id string, fetched_at timestamp, page_id long, pos int, city string")
    for name in [c for c in rg.PERSON_COLUMNS if c not in people.columns]:
        people = people.withColumn(name, F.lit(None).cast("string"))
    registry = spark.createDataFrame([("a", "old"), ("d", "kept")], "id string, city string")
    for name in [c for c in VOTER_FIELDS if c not in registry.columns]:
        registry = registry.withColumn(name, F.lit(None).cast("string"))
    got = {r.id: r.city for r in rg.register_voters(registry, people).collect()}
    assert got == {"a": "wins", "b": "wins", "c": "wins", "d": "kept"}
