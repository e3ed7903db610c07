"""Named batch jobs over the registry and the landed profile pages. Each
takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import registry as rg
from pollwise.operators.clusters import registration_clusters as cluster_ids
from pollwise.operators.decode import producer_messages
from pollwise.plans.common import DECODED_VOTES_SQL, profile_pages, registry, roster, vote_records
from pollwise.session import new_work_dir
from pollwise.sources.files import csv_scan_inferred, csv_scan_strings, csv_sink, write_messages

_KEYS = ["log_partition", "log_offset"]


def flatten_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat person row per record of every parsed profile page, fields renamed as the registries name them."""
    return rg.flatten_profiles(profile_pages(spark, tables_dir))


def register_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The voters file after upserting the latest profile record of every voter id; all columns as text."""
    work = new_work_dir(spark, "voters")
    write_voters_file(spark, tables_dir, f"{work}/voters", f"{work}/pages")
    return csv_scan_strings(spark, f"{work}/voters")


def write_voters_file(spark: SparkSession, tables_dir: str, voters_path: str, pages_path: str) -> None:
    """Run the registration upsert and write the voters file, and beside it the
    count of pages by outcome (``ok``, ``bad_status``, ``unparsed``)."""
    pages = profile_pages(spark, tables_dir)
    csv_sink(rg.register_voters(registry(spark, tables_dir), rg.voter_profiles(pages)), voters_path)
    rg.page_outcomes(pages).write.parquet(pages_path)


def registration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of a registration run: pages by outcome, records read, people, inserts and updates."""
    return rg.registration_summary(profile_pages(spark, tables_dir), registry(spark, tables_dir))


def register_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidates file made from the latest candidate page, each candidate with a different seeded party label."""
    return write_candidates_file(spark, tables_dir, f"{new_work_dir(spark, 'candidates')}/candidates")


def write_candidates_file(spark: SparkSession, tables_dir: str, candidates_path: str) -> DataFrame:
    """Build the roster (failing before any write if it is invalid), write the
    candidates file and return its rows."""
    people = rg.candidate_page_people(profile_pages(spark, tables_dir))
    candidates = rg.candidate_roster(people, rg.party_labels(spark, 5))
    csv_sink(candidates.orderBy("roster_pos").coalesce(1), candidates_path)
    return csv_scan_inferred(spark, candidates_path, candidates.schema)


def new_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People in voter profile pages not yet registered: first fetch time and number of pages holding them."""
    return rg.new_registrations(registry(spark, tables_dir), rg.voter_profiles(profile_pages(spark, tables_dir)))


def moved_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voters whose latest profile address matches none of their registry lines."""
    return rg.moved_voters(registry(spark, tables_dir), rg.voter_profiles(profile_pages(spark, tables_dir)))


def registry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry column: lines, NULL lines, blank lines and distinct values."""
    return rg.registry_quality_report(registry(spark, tables_dir))


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter ids on two or more registry lines, and whether those lines disagree."""
    return rg.duplicate_registrations(registry(spark, tables_dir))


def registry_by_state_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voter ids per (state, gender) as recorded, NULL a value of its own."""
    return rg.registry_by_state_gender(registry(spark, tables_dir))


def turnout_by_age_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voters, those who voted and the share, per age band of the smallest valid registered age."""
    return rg.turnout_by_age_bucket(registry(spark, tables_dir), vote_records(spark, tables_dir, ["id"], _KEYS))


def turnout_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voters, those who voted and the share, per registered gender text."""
    return rg.turnout_by_gender(registry(spark, tables_dir), vote_records(spark, tables_dir, ["id"], _KEYS))


def turnout_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voters, those who voted and the share, per registered state."""
    return rg.turnout_by_state(registry(spark, tables_dir), vote_records(spark, tables_dir, ["id"], _KEYS))


def registration_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter ids that are probably one person (shared name with postcode or photo), as connected clusters."""
    return cluster_ids(registry(spark, tables_dir))


def assign_vote_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry line with a seeded, uniformly chosen candidate and a fixed vote time: stand-in vote events."""
    return rg.assign_vote_choices(registry(spark, tables_dir), roster(spark, tables_dir))


def publish_vote_events_from_files(spark: SparkSession, voters_csv: str, candidates_csv: str, topic_dir: str) -> None:
    """Read the voters file (every column as text) and the candidates file,
    give every voter line a seeded candidate, and append one producer message
    per line, with no message key, to a topic folder."""
    voters = csv_scan_strings(spark, voters_csv)
    candidates = csv_scan_inferred(spark, candidates_csv)
    write_messages(producer_messages(rg.assign_vote_choices(voters, candidates)), topic_dir)


def publish_vote_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's published JSON message for every stand-in vote event (all members text, NULL as empty)."""
    work = new_work_dir(spark, "vote_events")
    csv_sink(registry(spark, tables_dir), f"{work}/voters")
    csv_sink(roster(spark, tables_dir), f"{work}/candidates")
    publish_vote_events_from_files(spark, f"{work}/voters", f"{work}/candidates", f"{work}/topic")
    messages = spark.read.parquet(f"{work}/topic").select(F.col("value").cast("string").alias("value"))
    return messages.select(F.nullif(F.get_json_object("value", "$.id"), F.lit("")).alias("id"), "value")


# --- The same results in plain SQL (DuckDB), used to check the plans. ------

_LENIENT_INT = (
    "CASE WHEN json_type(e, '{p}') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(e, '{p}') AS INTEGER) "
    "WHEN json_type(e, '{p}') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '{p}'), '^\\s*-?[0-9]+\\s*$') "
    "THEN try_cast(trim(json_extract_string(e, '{p}')) AS INTEGER) END"
)
_PEOPLE = (
    "pg AS (SELECT page_id, request_seed, fetched_at, body FROM profile_pages WHERE http_status = 200 "
    "AND coalesce(try(json_type(body)) = 'OBJECT', false) AND json_type(body, '$.results') = 'ARRAY'), "
    "ix AS (SELECT page_id, request_seed, fetched_at, body, "
    "unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM pg), "
    "el AS (SELECT page_id, request_seed, fetched_at, CAST(i + 1 AS INTEGER) AS pos, "
    "json_extract(body, '$.results[' || i || ']') AS e FROM ix), "
    "people AS (SELECT page_id, pos, request_seed, fetched_at, "
    "json_extract_string(e, '$.login.uuid') AS id, json_extract_string(e, '$.name.title') AS title, "
    "json_extract_string(e, '$.name.first') AS firstName, json_extract_string(e, '$.name.last') AS lastName, "
    "json_extract_string(e, '$.gender') AS gender, " + _LENIENT_INT.format(p="$.dob.age") + " AS age, "
    "json_extract_string(e, '$.location.city') AS city, json_extract_string(e, '$.location.state') AS state, "
    "json_extract_string(e, '$.location.country') AS country, "
    "json_extract_string(e, '$.location.postcode') AS postal_code, "
    "json_extract_string(e, '$.picture.large') AS photo_url FROM el) "
)
_VOTER_PEOPLE = (
    ", vp AS (SELECT * FROM people WHERE request_seed <> 'candidates' AND id IS NOT NULL AND id <> '') "
    ", latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, "
    "page_id DESC, pos DESC) AS rn FROM vp) WHERE rn = 1) "
)

FLATTENED_PROFILES_SQL = "WITH " + _PEOPLE + (
    "SELECT page_id, pos, id, title, firstName, lastName, gender, age, city, state, country, postal_code, "
    "photo_url FROM people"
)

NEW_REGISTRATIONS_SQL = "WITH " + _PEOPLE + _VOTER_PEOPLE + (
    "SELECT id, min(fetched_at) AS first_fetched_at, CAST(count(DISTINCT page_id) AS BIGINT) AS pages FROM vp "
    "WHERE NOT EXISTS (SELECT 1 FROM voter_registry r WHERE r.id = vp.id) GROUP BY id"
)

MOVED_VOTERS_SQL = "WITH " + _PEOPLE + _VOTER_PEOPLE + (
    "SELECT id, city AS new_city, state AS new_state, postal_code AS new_postal_code, fetched_at FROM latest l "
    "WHERE EXISTS (SELECT 1 FROM voter_registry r WHERE r.id = l.id) AND NOT EXISTS (SELECT 1 FROM voter_registry r "
    "WHERE r.id = l.id AND r.city IS NOT DISTINCT FROM l.city AND r.state IS NOT DISTINCT FROM l.state "
    "AND r.postal_code IS NOT DISTINCT FROM l.postal_code)"
)

VOTER_ADDRESS_HISTORY_SQL = "WITH " + _PEOPLE + (
    ", k AS (SELECT * FROM people WHERE id IS NOT NULL AND id <> ''), "
    "s AS (SELECT *, lag(city) OVER w AS pc, lag(state) OVER w AS ps, lag(postal_code) OVER w AS pp, "
    "row_number() OVER w AS n FROM k WINDOW w AS (PARTITION BY id ORDER BY fetched_at, page_id, pos)), "
    "st AS (SELECT * FROM s WHERE n = 1 OR city IS DISTINCT FROM pc OR state IS DISTINCT FROM ps "
    "OR postal_code IS DISTINCT FROM pp) "
    "SELECT id, city, state, postal_code, fetched_at AS valid_from, "
    "lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, page_id, pos) AS valid_to, "
    "lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, page_id, pos) IS NULL AS is_current FROM st"
)

_REGISTRY_COLUMNS = ["id", "title", "firstName", "lastName", "gender", "age", "city", "state", "country",
                     "postal_code", "voter_photo_url"]

REGISTRY_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS lines, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_lines, "
    f"CAST(count(*) FILTER (WHERE regexp_matches(\"{c}\", '^\\s*$')) AS BIGINT) AS blank_lines, "
    f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values FROM voter_registry"
    for c in _REGISTRY_COLUMNS
)

DUPLICATE_REGISTRATIONS_SQL = (
    "WITH d AS (SELECT id, count(*) AS lines, count(DISTINCT (" + ", ".join(f'"{c}"' for c in _REGISTRY_COLUMNS)
    + ")) AS distinct_lines FROM voter_registry GROUP BY id HAVING count(*) >= 2) "
    "SELECT id, CAST(lines AS BIGINT) AS lines, CAST(distinct_lines AS BIGINT) AS distinct_lines, "
    "distinct_lines > 1 AS conflicting FROM d"
)

REGISTRY_BY_STATE_GENDER_SQL = (
    "SELECT state, gender, CAST(count(DISTINCT id) AS BIGINT) AS voters FROM voter_registry GROUP BY ALL"
)

_TURNOUT = (
    "WITH " + DECODED_VOTES_SQL + ", "
    "reg AS (SELECT id, min(CASE WHEN regexp_matches(age, '^\\s*[0-9]+\\s*$') THEN try_cast(trim(age) AS INTEGER) END) AS age, "
    "min(gender) AS gender, min(state) AS state FROM voter_registry WHERE id IS NOT NULL GROUP BY id), "
    "f AS (SELECT reg.*, EXISTS (SELECT 1 FROM votes v WHERE v.id = reg.id) AS voted FROM reg) "
    "SELECT {key} AS {name}, CAST(count(*) AS BIGINT) AS registered, CAST(count(*) FILTER (WHERE voted) AS BIGINT) "
    "AS voted, count(*) FILTER (WHERE voted) / count(*) AS turnout FROM f GROUP BY 1"
)
TURNOUT_BY_AGE_BUCKET_SQL = _TURNOUT.replace("{key}", "CASE WHEN age IS NULL OR age < 18 THEN 'unknown' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34' "
        "WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END"
).replace("{name}", "age_bucket")
TURNOUT_BY_GENDER_SQL = _TURNOUT.replace("{key}", "gender").replace("{name}", "gender")
TURNOUT_BY_STATE_SQL = _TURNOUT.replace("{key}", "state").replace("{name}", "state")

_H = "CAST('0x' || substr(md5('22:' || coalesce({x}, '')), 1, 15) AS BIGINT)"

ASSIGNED_VOTE_CHOICES_SQL = (
    "WITH n AS (SELECT count(*) AS n FROM candidate_roster) "
    "SELECT r.*, c.candidate_id AS voted_to, TIMESTAMPTZ '2026-11-03 12:00:00+00' AS vote_timestamp "
    "FROM voter_registry r LEFT JOIN candidate_roster c "
    "ON c.roster_pos = 1 + (" + _H.format(x="r.id") + " % (SELECT n FROM n))"
)

CANDIDATE_ROSTER_SQL = "WITH " + _PEOPLE + (
    ", cp AS (SELECT * FROM people WHERE request_seed = 'candidates'), "
    "pick AS (SELECT page_id FROM cp ORDER BY fetched_at DESC, page_id DESC LIMIT 1), "
    "c AS (SELECT cp.*, row_number() OVER (ORDER BY " + _H.format(x="id") + ", id) AS rk FROM cp "
    "WHERE page_id = (SELECT page_id FROM pick)), "
    "l AS (SELECT 'party' || CAST(i AS VARCHAR) AS party FROM range(1, 6) t(i)), "
    "lr AS (SELECT party, row_number() OVER (ORDER BY " + _H.format(x="party") + ", party) AS rk FROM l) "
    "SELECT id AS candidate_id, concat_ws(' ', title, firstName, lastName) AS candidate_name, "
    "gender AS candidate_gender, age AS candidate_age, lr.party, photo_url, pos AS roster_pos "
    "FROM c JOIN lr ON c.rk = lr.rk"
)

REGISTRATION_SUMMARY_SQL = "WITH " + _PEOPLE + _VOTER_PEOPLE + (
    ", outcome AS (SELECT CASE WHEN http_status <> 200 THEN 'bad_status' "
    "WHEN coalesce(try(json_type(body)) = 'OBJECT', false) AND json_type(body, '$.results') = 'ARRAY' THEN 'ok' "
    "ELSE 'unparsed' END AS o FROM profile_pages), "
    "ids AS (SELECT DISTINCT id FROM vp), "
    "known AS (SELECT ids.id, EXISTS (SELECT 1 FROM voter_registry r WHERE r.id = ids.id) AS k FROM ids) "
    "SELECT 'pages_' || o AS measure, CAST(count(*) AS BIGINT) AS value FROM outcome GROUP BY o "
    "UNION ALL SELECT 'profile_records', CAST(count(*) AS BIGINT) FROM vp "
    "UNION ALL SELECT 'people', CAST(count(*) AS BIGINT) FROM known "
    "UNION ALL SELECT 'inserted', CAST(count(*) FILTER (WHERE NOT k) AS BIGINT) FROM known "
    "UNION ALL SELECT 'updated', CAST(count(*) FILTER (WHERE k) AS BIGINT) FROM known"
)
