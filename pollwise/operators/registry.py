"""Registration: profile pages to voter and candidate tables, registry
upserts, address history and registry profiling.

Profile pages are responses of a person-profile service: a JSON object with
a ``results`` array of nested person records. Only the fields the
registration jobs read are parsed; a page that is not status 200 or does not
parse gives no rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.hashing import DEFAULT_SEED, seeded_hash
from pollwise.functions.text import age_band, full_name, in_array, is_braced, lenient_int
from pollwise.functions.times import parse_vote_time
from pollwise.operators.decode import VOTER_FIELDS
from pollwise.operators.changelog import neighbor_in_key
from pollwise.operators.joins import bounded_broadcast, require_unique
from pollwise.session import accept_repeated_members

CANDIDATE_SEED = "candidates"
ADDRESS = ["city", "state", "postal_code"]


# The nested fields registration reads, by output column.
PROFILE_PATHS = {
    "id": "$.login.uuid",
    "title": "$.name.title",
    "firstName": "$.name.first",
    "lastName": "$.name.last",
    "gender": "$.gender",
    "age": "$.dob.age",
    "city": "$.location.city",
    "state": "$.location.state",
    "country": "$.location.country",
    "postal_code": "$.location.postcode",
    "photo_url": "$.picture.large",
}
PERSON_COLUMNS = list(PROFILE_PATHS)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``_results``, the parsed ``results`` array of each status
    200 page whose body is a JSON object holding one (NULL otherwise).

    The body is parsed once into Spark's semi-structured variant type; each
    record is then read leniently, so one malformed record (not an object, or
    a nested part of the wrong type) spoils only its own fields, never the
    page. Of a repeated member the last one holds; a body with more text after
    its object does not parse.
    """
    accept_repeated_members(pages.sparkSession)
    doc = F.call_function("try_parse_json", in_array(F.col("body")))
    results = F.call_function("try_variant_get", doc, F.lit("$[0].results"), F.lit("array<variant>"))
    second = F.call_function("try_variant_get", doc, F.lit("$[1]"), F.lit("variant"))
    ok = (F.col("http_status") == 200) & is_braced(F.col("body")) & second.isNull()
    return pages.withColumn("_results", F.when(ok, results))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Count of pages by outcome: ``ok``, ``bad_status`` or ``unparsed``."""
    outcome = (
        F.when(F.col("http_status") != 200, F.lit("bad_status"))
        .when(F.col("_results").isNull(), F.lit("unparsed"))
        .otherwise(F.lit("ok"))
    )
    return parsed_pages(pages).groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("pages"))


def _member(path: str) -> Column:
    """A string or number of a person record as text; NULL for any other kind."""
    text = F.call_function("try_variant_get", F.col("_p"), F.lit(path), F.lit("string"))
    kind = F.call_function("schema_of_variant", F.call_function("try_variant_get", F.col("_p"), F.lit(path), F.lit("variant")))
    unclear = text.isin("true", "false") | text.startswith("{") | text.startswith("[")
    return F.when(~unclear | (kind == "STRING"), text)


def flatten_profiles(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per person record of every parsed page: ``page_id``, ``pos``
    (1-based place in ``results``) and the 11 person columns, renamed the way
    the registries name them. A missing path, JSON null or a value of the
    wrong kind gives NULL; a numeric postcode becomes its digits (leading
    zeros are already lost in the number); ``age`` is INT when it is an
    integer number or integer text."""
    keep = list(keep or [])
    exploded = parsed_pages(pages).select("page_id", *keep, F.posexplode(F.col("_results")).alias("_pos", "_p"))
    columns = [
        (lenient_int(_member(path)) if name == "age" else _member(path)).alias(name)
        for name, path in PROFILE_PATHS.items()
    ]
    return exploded.select("page_id", (F.col("_pos") + 1).cast("int").alias("pos"), *keep, *columns)


def voter_profiles(pages: DataFrame) -> DataFrame:
    """Person records of voter pages (not the candidate page) that carry an
    id, with the page's fetch time."""
    voters = pages.where(F.col("request_seed") != F.lit(CANDIDATE_SEED))
    people = flatten_profiles(voters, keep=["fetched_at"])
    return people.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))


def addresses(pages: DataFrame) -> DataFrame:
    """Person records that carry an id, with their address and place in fetch order."""
    people = flatten_profiles(pages, keep=["fetched_at"])
    return people.where(F.col("id").isNotNull() & (F.col("id") != F.lit(""))).select("id", *ADDRESS, "fetched_at", "page_id", "pos")


def latest_profiles(people: DataFrame) -> DataFrame:
    """Per id, the record of the latest fetch (ties: larger page, later
    position). ``max_by`` combines map-side, so a person fetched very often
    costs one partial row per task."""
    order = F.struct("fetched_at", "page_id", "pos")
    cols = [c for c in people.columns if c != "id"]
    latest = F.max_by(F.struct(*cols), order)
    return people.groupBy("id").agg(latest.alias("_r")).select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def register_voters(registry: DataFrame, people: DataFrame) -> DataFrame:
    """Upsert profile records into the registry by id.

    An id with a profile record takes the latest one; any other id keeps a
    registry line. All columns stay text, as in the voters file. One shuffle:
    both inputs are unioned and reduced per id with a priority.
    """
    from_profiles = people.select(
        "id",
        F.lit(1).alias("_src"), "fetched_at", "page_id", "pos",
        *[F.col(c).cast("string").alias(c) for c in VOTER_FIELDS[1:-1]],
        F.col("photo_url").alias("voter_photo_url"),
    )
    from_registry = registry.select(
        "id",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("int").alias("pos"),
        *[F.col(c).cast("string") for c in VOTER_FIELDS[1:]],
    )
    rows = from_profiles.unionByName(from_registry)
    best = F.max_by(F.struct(*VOTER_FIELDS[1:]), F.struct("_src", "fetched_at", "page_id", "pos"))
    return rows.groupBy("id").agg(best.alias("_v")).select("id", *[F.col(f"_v.{c}").alias(c) for c in VOTER_FIELDS[1:]])


def new_registrations(registry: DataFrame, people: DataFrame) -> DataFrame:
    """Profile ids not yet registered: first fetch time and number of pages."""
    per_id = people.groupBy("id").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count_distinct("page_id").alias("pages"))
    return per_id.join(registry.select("id").where(F.col("id").isNotNull()), "id", "left_anti")


def moved_voters(registry: DataFrame, people: DataFrame) -> DataFrame:
    """Registered ids whose latest profile address matches none of their
    registry lines (NULL equal to NULL)."""
    latest = latest_profiles(people).select("id", *ADDRESS, "fetched_at")
    lines = registry.select("id", *ADDRESS).where(F.col("id").isNotNull())
    present = latest.join(lines.select("id"), "id", "left_semi")
    same = [present["id"] == lines["id"]] + [present[c].eqNullSafe(lines[c]) for c in ADDRESS]
    moved = present.join(lines, same, "left_anti")
    return moved.select(
        "id", F.col("city").alias("new_city"), F.col("state").alias("new_state"),
        F.col("postal_code").alias("new_postal_code"), "fetched_at",
    )


# Address history is scanned in segments of this many seconds of fetch time.
HISTORY_SEGMENT_SECONDS = 7 * 24 * 3600


def address_periods(records: DataFrame, segment_seconds: int = HISTORY_SEGMENT_SECONDS) -> DataFrame:
    """Slowly changing address history: per id, one period per run of equal
    addresses in (fetched_at, page_id, pos) order.

    ``records`` has id, city, state, postal_code, fetched_at, page_id, pos.
    Both scans (previous record, next period start) run per id and week of
    fetch time with a carry from neighbouring weeks, so a person fetched on a
    large share of all pages still spreads over many tasks.
    """
    order = ["fetched_at", "page_id", "pos"]
    week = F.floor(F.unix_seconds(F.col("fetched_at")) / F.lit(segment_seconds)).cast("bigint")
    prev = neighbor_in_key(records.select("id", *ADDRESS, *order), ["id"], order, ADDRESS, week, "previous")
    changed = F.col("previous_fetched_at").isNull() | ~F.struct(*[F.col(c) for c in ADDRESS]).eqNullSafe(
        F.struct(*[F.col(f"previous_{c}") for c in ADDRESS]))
    starts = prev.where(changed).select("id", *ADDRESS, *order)
    nxt = neighbor_in_key(starts, ["id"], order, [], week, "next")
    return nxt.select(
        "id", *ADDRESS,
        F.col("fetched_at").alias("valid_from"),
        F.col("next_fetched_at").alias("valid_to"),
        F.col("next_fetched_at").isNull().alias("is_current"),
    )


def changed_periods(earlier: DataFrame, records: DataFrame) -> DataFrame:
    """The address periods of the people in ``records``, from these and their ``earlier`` records.

    They are made anew: a period does not tell when its address was seen again,
    which decides where a record that arrives late belongs. A record given twice counts once.
    """
    touched = records.select("id").distinct()
    again = earlier.join(touched, "id", "left_semi").select(records.columns).unionByName(records)
    return address_periods(again.dropDuplicates(["id", "page_id", "pos"]))


def merge_address_history(history: DataFrame, earlier: DataFrame, records: DataFrame) -> DataFrame:
    """Merge new profile ``records`` into the history table made from the ``earlier``
    ones. People without new records keep their periods."""
    touched = records.select("id").distinct()
    return history.join(touched, "id", "left_anti").select(history.columns).unionByName(changed_periods(earlier, records))


def registry_quality_report(registry: DataFrame) -> DataFrame:
    """Per registry column: lines, NULLs, blank values and distinct values.

    The registry is unpivoted to (column, value) pairs; the distinct count
    then runs as a two-stage aggregation keyed by (column, value) first, so
    the few column keys never gather all values in one task.
    """
    cols = registry.columns
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols]))
    long = registry.select(pairs.alias("_p")).select("_p.column_name", "_p.v")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("v").isNull(), True)).alias("null_lines"),
        F.count(F.when(F.col("v").rlike(r"^\s*$"), True)).alias("blank_lines"),
        F.count_distinct("v").alias("distinct_values"),
    )


def duplicate_registrations(registry: DataFrame) -> DataFrame:
    line = F.struct(*[F.col(c) for c in registry.columns])
    per_id = registry.groupBy("id").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(line).alias("distinct_lines"))
    return per_id.where(F.col("lines") >= 2).withColumn("conflicting", F.col("distinct_lines") > 1)


def registry_by_state_gender(registry: DataFrame) -> DataFrame:
    return registry.groupBy("state", "gender").agg(F.count_distinct("id").alias("voters"))


def registered_voters(registry: DataFrame) -> DataFrame:
    """One row per registered id with the attributes turnout is split by:
    smallest valid age, smallest non-NULL gender and state text."""
    return registry.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(lenient_int(F.col("age"), allow_sign=False)).alias("age"),
        F.min("gender").alias("gender"),
        F.min("state").alias("state"),
    )


def turnout(registered: DataFrame, votes: DataFrame, by: Column, name: str) -> DataFrame:
    """Registered voters, those who voted, and the share, per ``by`` value.
    Voting ids are reduced to distinct ids (map-side) before the join."""
    voted_ids = votes.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_voted", F.lit(1))
    joined = registered.join(voted_ids, "id", "left")
    out = joined.groupBy(by.alias(name)).agg(
        F.count(F.lit(1)).alias("registered"), F.count("_voted").alias("voted"))
    return out.withColumn("turnout", F.col("voted") / F.col("registered"))


def turnout_by_age_bucket(registry: DataFrame, votes: DataFrame) -> DataFrame:
    return turnout(registered_voters(registry), votes, age_band(F.col("age")), "age_bucket")


def turnout_by_gender(registry: DataFrame, votes: DataFrame) -> DataFrame:
    return turnout(registered_voters(registry), votes, F.col("gender"), "gender")


def turnout_by_state(registry: DataFrame, votes: DataFrame) -> DataFrame:
    return turnout(registered_voters(registry), votes, F.col("state"), "state")


def party_labels(spark, n: int = 5) -> DataFrame:
    """Party labels ``party1`` .. ``party<n>``."""
    return spark.range(1, n + 1).select(F.concat(F.lit("party"), F.col("id").cast("string")).alias("party"))


def candidate_page_people(pages: DataFrame) -> DataFrame:
    """Person records of the latest candidate page that parses."""
    cands = pages.where(F.col("request_seed") == F.lit(CANDIDATE_SEED))
    people = flatten_profiles(cands, keep=["fetched_at"])
    latest_page = people.select("page_id", "fetched_at").distinct().orderBy(
        F.desc("fetched_at"), F.desc("page_id")).limit(1).select("page_id")
    return people.join(latest_page, "page_id", "left_semi")


def candidate_roster(people: DataFrame, labels: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Candidates from profile records, each with a different party label.

    Candidates are ranked by the seeded hash of their id (then id), labels by
    the hash of the label (then label), and equal ranks pair up. Fails when
    an id repeats or the labels run out. Both sides are bounded by the label
    count, checked before ranking.
    """
    require_unique(people, "id", "candidate profiles")
    n_people = people.count()
    n_labels = labels.count()
    if n_people > n_labels:
        raise ValueError(f"{n_people} candidates but only {n_labels} party labels")
    ranked_people = people.withColumn(
        "_rank", F.row_number().over(Window.orderBy(seeded_hash(F.col("id"), seed), F.col("id"))))
    ranked_labels = labels.withColumn(
        "_rank", F.row_number().over(Window.orderBy(seeded_hash(F.col("party"), seed), F.col("party"))))
    return ranked_people.join(bounded_broadcast(ranked_labels), "_rank").select(
        F.col("id").alias("candidate_id"),
        full_name(F.col("title"), F.col("firstName"), F.col("lastName")).alias("candidate_name"),
        F.col("gender").alias("candidate_gender"),
        F.col("age").alias("candidate_age"),
        "party",
        "photo_url",
        F.col("pos").alias("roster_pos"),
    )


VOTE_TIME = datetime(2026, 11, 3, 12, 0, 0, tzinfo=timezone.utc)


def assign_vote_choices(registry: DataFrame, roster: DataFrame, seed: int = DEFAULT_SEED,
                        vote_time: datetime = VOTE_TIME) -> DataFrame:
    """Give each registry line the candidate at roster position
    ``1 + (h(id) mod n)`` and a fixed vote time. Depends only on the id, so
    it is the same under any order or partitioning."""
    small = bounded_broadcast(roster.select("candidate_id", "roster_pos"))
    n = small.count()
    pos = (F.pmod(seeded_hash(F.col("id"), seed), F.lit(n)) + 1).cast("int")
    text = vote_time.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    chosen = registry.withColumn("_pos", pos).join(small, F.col("_pos") == F.col("roster_pos"), "left")
    return chosen.select(
        *[F.col(c) for c in registry.columns],
        F.col("candidate_id").alias("voted_to"),
        parse_vote_time(F.lit(text)).alias("vote_timestamp"),
    )


def registration_summary(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per measure of a registration run: pages by outcome, person
    records read, distinct people, and how many of them the upsert inserts
    (not yet registered) or updates (already registered)."""
    outcomes = page_outcomes(pages).select(F.concat(F.lit("pages_"), F.col("outcome")).alias("measure"),
                                           F.col("pages").cast("bigint").alias("value"))
    people = voter_profiles(pages)
    ids = people.select("id").distinct()
    registered = registry.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_known", F.lit(1))
    flagged = ids.join(registered, "id", "left")
    counts = people.agg(F.count(F.lit(1)).alias("n")).select(F.lit("profile_records").alias("measure"), F.col("n").alias("value"))
    split = flagged.agg(
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(F.col("_known").isNull(), True)).alias("inserted"),
        F.count("_known").alias("updated"),
    ).select(F.explode(F.array(
        F.struct(F.lit("people").alias("measure"), F.col("people").alias("value")),
        F.struct(F.lit("inserted").alias("measure"), F.col("inserted").alias("value")),
        F.struct(F.lit("updated").alias("measure"), F.col("updated").alias("value")),
    )).alias("_m")).select("_m.measure", "_m.value")
    return outcomes.unionByName(counts).unionByName(split)
